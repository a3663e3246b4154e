"""Sources and sinks: raw exports, header CSV files and stored Parquet tables."""

from lakestrata.sources.exports import (
    EXPORT_SCHEMAS,
    export_path,
    read_csv_snapshot,
    read_export,
    write_header_csv,
)
from lakestrata.sources.tables import TableStore

__all__ = [
    "EXPORT_SCHEMAS",
    "TableStore",
    "export_path",
    "read_csv_snapshot",
    "read_export",
    "write_header_csv",
]
