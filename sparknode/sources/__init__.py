"""Readers with explicit schemas, validating ingest jobs, and sinks."""
