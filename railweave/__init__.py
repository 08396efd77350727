"""Route-network analytics on Apache Spark: build graphs, rankings and models from raw stop data."""

__version__ = "0.1.0"
