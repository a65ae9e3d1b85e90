"""Fuel analytics for vehicle fleets on Apache Spark."""

__version__ = "0.3.0"
