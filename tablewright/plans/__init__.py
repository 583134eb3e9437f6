"""Spark execution utilities: lineage truncation, skew handling and concurrent actions."""
