"""Popularity scores for products, brands and categories, computed from e-commerce clickstream data on Spark."""

__version__ = "0.1.0"
