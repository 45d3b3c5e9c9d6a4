"""Structured Streaming jobs: landed files are read as streams and merged
into stored tables by key, so restarts resume from Spark's checkpoint and
replayed micro-batches change nothing."""
