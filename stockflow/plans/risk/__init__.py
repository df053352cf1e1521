"""Stockout and overstock risk detection, root cause analysis and mitigation."""
