"""Incremental certificate pipelines on Structured Streaming."""
