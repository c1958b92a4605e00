"""Purchasing: spend, purchase orders and suppliers."""
