"""Structured Streaming over landed files: ingestion, cleaning and live monitors."""
