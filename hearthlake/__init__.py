"""Bronze, Silver and Gold tables for a housing provider, built and validated with PySpark."""

__version__ = "0.1.0"
