"""The dashboard's view and measures."""
