"""Incremental ingestion of arriving scan files with Structured Streaming."""
