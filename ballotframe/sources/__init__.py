"""Schemas, table and CSV reading, landing of published files, and table sinks."""
