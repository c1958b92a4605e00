"""Tests for the supplyloom package."""
