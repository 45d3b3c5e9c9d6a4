"""Reading landed tables and writing results."""

from ledgerline.sources.files import (csv_scan_inferred, csv_scan_typed, csv_sink,
                                      read_back, sql_over_tables, table_append,
                                      table_create_replace)
from ledgerline.sources.landed import LandedTables, read_landed

__all__ = [
    "LandedTables", "csv_scan_inferred", "csv_scan_typed", "csv_sink", "read_back",
    "read_landed", "sql_over_tables", "table_append", "table_create_replace",
]
