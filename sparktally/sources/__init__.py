"""Readers and writers: text lines, headerless delimited files, TSV and CSV."""

from sparktally.sources.delimited import (
    MOVIES_FILE_SCHEMA,
    RATINGS_FILE_SCHEMA,
    USERS_FILE_SCHEMA,
    from_rows,
    read_delimited,
)
from sparktally.sources.sinks import read_csv, read_tsv, write_csv, write_reports, write_tsv
from sparktally.sources.text import read_lines, read_text_lines

__all__ = [
    "MOVIES_FILE_SCHEMA",
    "RATINGS_FILE_SCHEMA",
    "USERS_FILE_SCHEMA",
    "from_rows",
    "read_csv",
    "read_delimited",
    "read_lines",
    "read_text_lines",
    "read_tsv",
    "write_csv",
    "write_reports",
    "write_tsv",
]
