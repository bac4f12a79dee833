"""Structured Streaming versions of the incremental jobs, each with a checkpoint and replay-safe writes."""
