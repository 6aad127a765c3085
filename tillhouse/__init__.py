"""Tillhouse: PySpark nightly batch and order streaming pipelines for an online shop."""

__version__ = "0.1.0"
