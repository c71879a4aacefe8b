"""Predictive models trained on the school's historical data."""
