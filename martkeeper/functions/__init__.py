"""Column functions. All except the JSON and HTML parsers use native Spark expressions."""
