"""Scores, benchmarks and quality checks for field interviews of farmers and retailers, on Spark."""

__version__ = "0.1.0"
