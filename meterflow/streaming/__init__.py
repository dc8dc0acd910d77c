"""Structured Streaming versions of the jobs, with checkpoints and batch-keyed sinks."""
