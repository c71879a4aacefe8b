"""Skew-tolerant joins, ordered scans, rankings and graph algorithms."""
