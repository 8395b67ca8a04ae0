"""Readers for sales feeds, CSV files and warehouse extracts, using their declared schemas."""
