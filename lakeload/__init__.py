"""Load relational tables into a data lake, keep them in sync and run reports, using Spark."""

__version__ = "0.1.0"
