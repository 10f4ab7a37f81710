"""Profile, clean, model and report on large collections of product reviews with Spark."""

__version__ = "0.2.0"
