"""Table sources: explicit schemas, readers and validating ingest jobs."""

from bramble.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
