"""Starwake uses Spark to keep a star-schema warehouse in sync with an order database's change feed."""

__version__ = "0.1.0"
