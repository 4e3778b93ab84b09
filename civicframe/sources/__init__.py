"""Readers and writers."""

from civicframe.sources.files import (
    scan_csv,
    scan_delimited,
    sink_csv,
)
from civicframe.sources.tables import read_table, work_dir

__all__ = [
    "read_table",
    "scan_csv",
    "scan_delimited",
    "sink_csv",
    "work_dir",
]
