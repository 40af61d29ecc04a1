"""Store and analyse daily snapshots of video engagement metrics with PySpark."""

__version__ = "0.1.0"
