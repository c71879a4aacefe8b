"""Column expressions for titles, states, times and CSV fields."""
