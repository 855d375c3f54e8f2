"""Structured Streaming jobs: the current series, the page history and load quality,
each kept up to date micro-batch by micro-batch and resumable from its checkpoint."""
