"""Spark jobs that predict delivery delays from hourly weather observations."""

__version__ = "0.1.0"
