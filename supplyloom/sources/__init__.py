"""Readers for source system tables and writers for job results."""
