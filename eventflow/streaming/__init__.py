"""Structured Streaming forms of the jobs: file streams of the tables, keyed state
in tables, idempotent upserting sinks and restartable checkpoints."""
