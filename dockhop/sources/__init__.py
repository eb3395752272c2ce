"""Data sources and sinks: input tables, raw data deliveries, databases and output tables."""
