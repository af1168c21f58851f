"""Sirena: cleaning, georeferencing and reporting of emergency-call records on Apache Spark."""

__version__ = "0.2.0"
