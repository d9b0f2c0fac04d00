"""Ingestion of raw text into typed tables, with a quarantine for lines that cannot be loaded."""
