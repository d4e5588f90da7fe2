"""Price models. Spark aggregates the sales into sufficient statistics; only small systems are solved in NumPy."""
