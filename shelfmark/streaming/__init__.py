"""Structured Streaming jobs: keyed promotion state shared by the promotion and book streams,
landing of the raw topics, and live monitoring aggregates."""
