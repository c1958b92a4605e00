"""Forecasts, stock policy and material plans."""
