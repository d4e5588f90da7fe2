"""Predefined queries over a directory of input tables (see ``sources.dataset``).

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables use a new directory under ``spark.checkpoint.dir`` and return the written data.
"""
