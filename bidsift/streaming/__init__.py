"""Structured Streaming jobs that incrementally update tables from the scraper's Parquet files in inbox directories."""
