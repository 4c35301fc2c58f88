"""Structured Streaming jobs that incrementally update outputs as input arrives."""
