"""Structured Streaming jobs over file streams of edits and key-value writes."""
