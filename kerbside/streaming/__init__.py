"""Incremental ticket processing: batch upserts and Structured Streaming jobs."""
