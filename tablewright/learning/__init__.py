"""Machine learning models trained on the tables."""
