"""Structured Streaming versions of the quoting, ingestion and monitoring jobs."""
