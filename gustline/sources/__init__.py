"""Readers for the landed tables and raw station files, and writers for every output table."""

from gustline.sources.sinks import (
    read_table,
    write_by_year,
    write_headerless_csv,
    write_quarantine,
    write_table,
    write_text_export,
)
from gustline.sources.tables import TableSet, read_fetched_copies, read_logger_files, read_text_export

__all__ = [
    "TableSet",
    "read_fetched_copies",
    "read_logger_files",
    "read_table",
    "read_text_export",
    "write_by_year",
    "write_headerless_csv",
    "write_quarantine",
    "write_table",
    "write_text_export",
]
