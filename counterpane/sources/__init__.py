"""Readers and writers for the study's raw feeds and settings tables."""
