"""Reading invoice, line-item and tier tables from Parquet folders or CSV files."""
from ledgerlens.sources.tables import InputTables, load_tables, read_table

__all__ = [
    "InputTables",
    "load_tables",
    "read_table",
]
