"""Exactly-once Structured Streaming from Parquet files into versioned tables."""
