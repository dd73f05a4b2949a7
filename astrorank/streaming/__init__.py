"""Structured Streaming jobs: lead routing, lead de-duplication and incremental upkeep."""
