"""Prices and price conditions."""
