"""Readers and writers."""

from tripmart.sources.sinks import (
    append_rows,
    read_clean_trips,
    write_clean_trips,
    write_single_csv,
)
from tripmart.sources.trips import conform_trips, read_trip_file, read_trips, require_paths, source_name
from tripmart.sources.warehouse import WarehouseStore
from tripmart.sources.zones import read_zones

__all__ = [
    "WarehouseStore",
    "append_rows",
    "conform_trips",
    "read_clean_trips",
    "read_trip_file",
    "read_trips",
    "read_zones",
    "require_paths",
    "source_name",
    "write_clean_trips",
    "write_single_csv",
]
