"""Apache Spark pipelines that transform a web shop's raw feeds into clean tables, live views and reports."""

__version__ = "0.1.0"
