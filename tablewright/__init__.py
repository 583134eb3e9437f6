"""Query, modify and validate related tables on Spark."""

__version__ = "0.1.0"
