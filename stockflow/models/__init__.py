"""Demand and stockout models, trained with Spark aggregations over all series."""
