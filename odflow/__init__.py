"""Origin-destination mobility networks from device pings, on Apache Spark."""

__version__ = "0.1.0"
