"""Composed plans: curation, profiling, model studies and clustering."""
