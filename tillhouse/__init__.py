"""Tillhouse: nightly retail ETL pipelines on Spark, from landing files to reporting tables."""

__version__ = "0.1.0"
