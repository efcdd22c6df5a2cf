"""Incremental ingestion of the feeds and merges of the daily tables."""
