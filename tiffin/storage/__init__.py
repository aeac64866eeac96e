"""Versioned Parquet tables that are published together with their load state."""
