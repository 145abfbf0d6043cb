"""Data sources and sinks: input tables, CSV exports, topics and output tables."""
