"""Playledger: a listening-history warehouse and its reports, built on PySpark."""

__version__ = "0.1.0"
