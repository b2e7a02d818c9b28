"""Structured Streaming jobs and the bucketed keyed tables they upsert into."""
