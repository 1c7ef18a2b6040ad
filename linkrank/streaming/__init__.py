"""Structured Streaming jobs that update tables from incoming dumps and change feeds."""
