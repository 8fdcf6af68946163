"""Data sources and sinks: input tables, topics, landed files and stored results."""
