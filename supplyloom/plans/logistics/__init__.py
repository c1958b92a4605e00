"""Shipments and carriers."""
