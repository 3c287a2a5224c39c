"""Readers and writers: CSV export, Parquet layers, landed event files, sinks."""

from flowmetrics.sources.events import (
    landed_file_lines,
    parse_purchase_lines,
    parse_trip_lines,
    purchase_records_from_files,
    read_landing_lines,
    trip_records_from_files,
    unread_purchase_values,
    unread_trip_values,
    with_event_time,
)
from flowmetrics.sources.sales_csv import read_sales_csv, write_sales_csv
from flowmetrics.sources.tables import read_category, read_csv, read_table, write_csv, write_table

__all__ = [
    "landed_file_lines",
    "parse_purchase_lines",
    "parse_trip_lines",
    "purchase_records_from_files",
    "read_category",
    "read_csv",
    "read_landing_lines",
    "read_sales_csv",
    "read_table",
    "trip_records_from_files",
    "unread_purchase_values",
    "unread_trip_values",
    "with_event_time",
    "write_csv",
    "write_sales_csv",
    "write_table",
]
