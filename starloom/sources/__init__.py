"""Data sources and sinks: feed files, the warehouse and databases."""
