"""Import CSV deliveries into a store."""
