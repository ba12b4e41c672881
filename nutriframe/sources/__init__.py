"""Readers and writers of release tables (Parquet and CSV)."""

from nutriframe.sources.release import SCHEMAS, Release, load_release, read_table

__all__ = ["SCHEMAS", "Release", "load_release", "read_table"]
