"""Train, evaluate and explain classifiers from raw tables with Spark SQL and MLlib."""

__version__ = "0.1.0"
