"""Readers and writers: landing CSV files, raw tables and published tables."""

from scadalake.sources.landing import audit_landing_lines, field_count, relative_file_name
from scadalake.sources.readings import (
    READING_SCHEMA,
    read_readings_csv,
    reading_columns,
    typed_readings,
)
from scadalake.sources.snapshots import SnapshotStore
from scadalake.sources.tables import CatalogTableStore, TableStore

__all__ = [
    "READING_SCHEMA",
    "CatalogTableStore",
    "SnapshotStore",
    "TableStore",
    "audit_landing_lines",
    "field_count",
    "read_readings_csv",
    "reading_columns",
    "relative_file_name",
    "typed_readings",
]
