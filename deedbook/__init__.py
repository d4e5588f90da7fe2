"""Spark jobs that turn a raw register of home sales into price tables, audits and policy analyses."""

__version__ = "0.1.0"
