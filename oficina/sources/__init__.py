"""Readers for the operational extracts and writers for snapshots."""

from oficina.sources.tables import Catalog, read_table, write_table

__all__ = ["Catalog", "read_table", "write_table"]
