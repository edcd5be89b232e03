"""Load, validate and analyse Brazilian electronic invoices (NF-e) with Apache Spark."""

__version__ = "0.1.0"
