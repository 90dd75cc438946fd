"""Order enrichment and item-to-item recommendation on Spark."""

__version__ = "0.3.0"
