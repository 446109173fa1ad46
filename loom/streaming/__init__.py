"""Structured Streaming queries, the per-batch change log and the incremental edge merge."""
