"""Rank the terms and triples of large RDF knowledge graphs on Apache Spark."""

__version__ = "0.1.0"
