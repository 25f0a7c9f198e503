"""Ingestion and cleaning of historical data, reports and weather API responses."""
