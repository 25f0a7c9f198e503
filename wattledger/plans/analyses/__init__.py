"""Trends, rankings, peaks, shortages and coverage."""
