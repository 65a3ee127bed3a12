"""Structured Streaming versions of the batch jobs: file sources, stateful
aggregates with checkpoints, and result tables kept current by upsert."""
