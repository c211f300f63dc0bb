"""Schemas, readers, sinks and ingestion of trace tables."""

from tracelens.sources.schemas import MANDATORY, SCHEMAS, TRACE_2011, TRACE_2019, schema_of
from tracelens.sources.readers import load_table, read_table, stream_glob, table_path
from tracelens.sources.sinks import export_preview, write_csv, write_table

__all__ = [
    "MANDATORY", "SCHEMAS", "TRACE_2011", "TRACE_2019", "schema_of",
    "load_table", "read_table", "stream_glob", "table_path",
    "export_preview", "write_csv", "write_table",
]
