"""Pluggable text embedding models for the ingest and search jobs."""
