"""A lakehouse for food-delivery orders, built on PySpark."""

__version__ = "0.1.0"
