"""Reproducible synthetic tables built from ``spark.range``."""
