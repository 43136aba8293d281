"""Cleaning, reconciliation and reporting of clinic data on Apache Spark."""

__version__ = "0.1.0"
