"""Spark jobs that load, reconcile and monitor a reporting warehouse."""

__version__ = "0.2.0"
