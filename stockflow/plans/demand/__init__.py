"""Demand profiling and SKU classification."""
