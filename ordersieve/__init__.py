"""Clean, deduplicate and monitor order files with Apache Spark."""

__version__ = "0.1.0"
