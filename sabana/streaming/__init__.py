"""Structured Streaming versions of the transaction jobs."""
