"""Streaming queries, each run to completion over its archived input."""
