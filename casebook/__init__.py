"""Casebook: ingest, profile, warehouse and model large tables of incident records on Spark."""

__version__ = "0.1.0"
