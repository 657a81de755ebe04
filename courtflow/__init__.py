"""Basketball play-by-play loading and possession analytics on Apache Spark."""

__version__ = "0.1.0"
