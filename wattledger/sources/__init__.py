"""Readers and writers for snapshots, CSV exports, landing folders and stored tables."""
