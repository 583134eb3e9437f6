"""Data sources and sinks: files, databases and the session catalog."""
