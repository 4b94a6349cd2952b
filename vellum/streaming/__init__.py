"""Structured Streaming forms of the cleaning job, the change-feed merge and the quality counts."""
