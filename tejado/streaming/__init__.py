"""Structured Streaming and batch-incremental loads of footprint lines."""
