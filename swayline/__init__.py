"""Event-time window sums and accelerometer stream processing on Apache Spark."""

__version__ = "0.1.0"
