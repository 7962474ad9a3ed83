"""Spark jobs that sync an issue tracker's time entries into a work ledger and audit the result."""

__version__ = "0.1.0"
