"""Structured Streaming jobs: change-feed replication and event loading."""
