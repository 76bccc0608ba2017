"""Spark jobs that keep a product catalogue and its customer prices in sync with an ERP system."""

__version__ = "0.1.0"
