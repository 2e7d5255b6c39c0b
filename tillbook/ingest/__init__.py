"""Ingestion of incoming batches and logs into stored tables, preserving key constraints."""
