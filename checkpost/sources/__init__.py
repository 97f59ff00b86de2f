"""Sources and sinks: Parquet tables, CSV exports and JDBC databases."""

from checkpost.sources.tables import (
    FLAGS_TABLE,
    LEDGER_TABLE,
    POST_STOPS_TABLE,
    RAW_LOG_TABLE,
    SUBMISSIONS_TABLE,
    read_jdbc_table,
    read_ledger,
    read_stop_log,
    read_stored_ledger,
    read_submissions,
    scan_csv,
    scan_table,
    table_path,
    write_jdbc_table,
    write_ledger,
    write_table,
)

__all__ = [
    "FLAGS_TABLE",
    "LEDGER_TABLE",
    "POST_STOPS_TABLE",
    "RAW_LOG_TABLE",
    "SUBMISSIONS_TABLE",
    "read_jdbc_table",
    "read_ledger",
    "read_stop_log",
    "read_stored_ledger",
    "read_submissions",
    "scan_csv",
    "scan_table",
    "table_path",
    "write_jdbc_table",
    "write_ledger",
    "write_table",
]
