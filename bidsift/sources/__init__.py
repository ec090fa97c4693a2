"""Readers and writers for raw snapshots, scraper databases, CSV, boundary files and published releases."""
