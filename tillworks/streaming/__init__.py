"""Structured Streaming consumers of the sales topic and of lookup requests."""
