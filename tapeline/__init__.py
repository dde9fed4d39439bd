"""Tapeline: ingest, roll up, monitor and search market trade events on Spark."""

__version__ = "0.1.0"
