"""Structured Streaming jobs over the export feed and the price sheet lines."""
