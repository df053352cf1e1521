"""Demand forecasts, backtests and accuracy metrics."""
