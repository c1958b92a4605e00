"""Ingestion and normalisation of source extracts."""
