"""Deletes and key updates that preserve referential integrity."""
