"""Product recommendations for advertisers, computed from event logs with Apache Spark."""

__version__ = "0.1.0"
