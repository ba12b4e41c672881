"""Operators that prepare text for training: formatting, filtering, deduplication and packing."""
