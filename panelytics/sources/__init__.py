"""Declared schemas, schema-checked reading and stored tables."""

from panelytics.sources.schemas import SCHEMAS
from panelytics.sources.tables import (
    SchemaMismatch,
    Sources,
    latest_commit,
    read_stored,
    read_table,
    small_side,
    write_table,
)

__all__ = ["SCHEMAS", "SchemaMismatch", "Sources", "latest_commit", "read_stored", "read_table",
           "small_side", "write_table"]
