"""Table definitions, warehouse storage, and CSV and JSON readers and writers."""
