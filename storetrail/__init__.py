"""Load, maintain and analyse the access logs of a cloud object store with Spark."""

__version__ = "0.1.0"
