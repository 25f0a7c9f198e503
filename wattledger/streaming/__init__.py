"""Structured Streaming jobs that incrementally update a workspace as input arrives."""
