"""Read-only reports on the staff database."""
