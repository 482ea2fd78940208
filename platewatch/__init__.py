"""Platewatch: ingest, clean, publish and analyse food inspection records on Apache Spark."""

__version__ = "0.1.0"
