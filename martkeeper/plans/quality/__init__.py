"""Data quality checks for marts (reporting tables) and source system records."""
