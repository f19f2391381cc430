"""Structured Streaming and incremental (batch-by-batch) versions of the jobs."""
