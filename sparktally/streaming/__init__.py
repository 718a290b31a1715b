"""Structured Streaming jobs: word counts, rating aggregates and drop ingestion."""
