"""Demand analytics and replenishment planning for store and SKU series, on Spark."""

__version__ = "0.1.0"
