"""Synthetic school data, row-by-row reference models and comparison helpers for tests."""
