"""Structured Streaming jobs over the arriving activity log and legacy files.

Each job reads a file stream (new Parquet files landing in a folder), keeps its
progress in a checkpoint and its durable state in tables under a state folder,
and is safe to stop and restart: every micro-batch is applied idempotently, so a
batch replayed after a failure neither loses nor double-counts rows.
"""
