"""Readers. Each returns a lazy DataFrame; only file metadata (names, footers) is touched on the driver."""

from taxilake.sources.listings import list_files
from taxilake.sources.lookups import (
    csv_records,
    read_csv_lines,
    read_code_entries,
    read_keyed_json,
    read_keyed_json_codes,
    read_zone_entries,
)
from taxilake.sources.runlog import read_run_log
from taxilake.sources.trips import read_landed_files, read_trip_layouts

__all__ = [
    "list_files",
    "csv_records",
    "read_csv_lines",
    "read_code_entries",
    "read_keyed_json",
    "read_keyed_json_codes",
    "read_zone_entries",
    "read_run_log",
    "read_landed_files",
    "read_trip_layouts",
]
