"""Structured Streaming jobs.

State is persisted in tables rather than executor memory, and late data is never dropped. Batch
processing is idempotent, so restarting from a checkpoint neither loses nor duplicates input.
"""
