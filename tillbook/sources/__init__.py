"""Sources and sinks: typed Parquet scans and writes, and JDBC exchange."""

from tillbook.sources.parquet import (
    empty_ledger,
    high_water_mark,
    ledger_from_rows,
    read_ledger,
    read_requests,
    read_table,
    table_exists,
    table_path,
    write_ledger,
    write_table,
    write_version,
)
from tillbook.sources.versions import Edit

__all__ = [
    "Edit",
    "empty_ledger",
    "high_water_mark",
    "ledger_from_rows",
    "read_ledger",
    "read_requests",
    "read_table",
    "table_exists",
    "table_path",
    "write_ledger",
    "write_table",
    "write_version",
]
