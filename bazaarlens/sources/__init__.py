"""Reading the marketplace tables with their declared schemas."""

from bazaarlens.sources.schemas import TABLE_DDL, TABLE_NAMES, table_schema
from bazaarlens.sources.tables import (
    MarketplaceTables,
    SchemaMismatch,
    conform,
    load_tables,
    read_table,
    tables_from_frames,
)

__all__ = [
    "TABLE_DDL",
    "TABLE_NAMES",
    "MarketplaceTables",
    "SchemaMismatch",
    "conform",
    "load_tables",
    "read_table",
    "table_schema",
    "tables_from_frames",
]
