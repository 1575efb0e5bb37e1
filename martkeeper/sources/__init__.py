"""Reading and writing: input tables, published tables, exports and the alert outbox."""
