"""Ingestion of raw JSON lines into log tables: parsing, full loads, incremental updates and lookups."""
