"""Read-only reports. Each takes a `School` and returns a DataFrame."""
