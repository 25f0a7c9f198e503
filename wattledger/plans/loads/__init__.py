"""Warehouse loads, data quality checks and the daily update."""
