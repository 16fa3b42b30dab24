"""Structured Streaming jobs: new mail and new topic records, checkpointed."""
