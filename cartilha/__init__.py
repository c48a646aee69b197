"""Cartilha: a PySpark batch and streaming lakehouse for child literacy measurements."""

__version__ = "0.1.0"
