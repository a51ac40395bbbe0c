"""Sources and sinks: raw feed readers, feed typing, keyed JSON documents, table writers."""

from busclock.sources.tables import read_raw, workspace, job_folder
from busclock.sources.feeds import ingest_dispatch, ingest_gps, read_csv_feed, apply_mapping
from busclock.sources.documents import (read_keyed_json, read_nested_keyed_json, stop_entries,
                                        route_entries, convert_stops, convert_routes)
from busclock.sources.sinks import write_partitioned, read_partitioned, write_csv, read_csv

__all__ = ["read_raw", "workspace", "job_folder", "ingest_dispatch", "ingest_gps",
           "read_csv_feed", "apply_mapping", "read_keyed_json", "read_nested_keyed_json",
           "stop_entries", "route_entries", "convert_stops", "convert_routes",
           "write_partitioned", "read_partitioned", "write_csv", "read_csv"]
