"""Shared constants for the `sql` modules, which define DuckDB reference queries for the tests."""

from meterlake.clock import EXTRACT_TIME

NOW = f"TIMESTAMPTZ '{EXTRACT_TIME.isoformat()}'"
