"""Seasonality, forecasts, cooling demand and peak stress."""
