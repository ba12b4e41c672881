"""Structured Streaming forms of curation steps, for releases delivered as files over time."""
