"""Structured Streaming pipelines and the incremental state they keep."""
