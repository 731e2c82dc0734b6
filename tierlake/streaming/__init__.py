"""Structured Streaming versions of the sales landing and the running
aggregates; see ``tierlake.streaming.jobs``."""
