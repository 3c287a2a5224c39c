"""Column expressions shared by the operators."""

from flowmetrics.functions.parsing import event_time, strict_date
from flowmetrics.functions.ordering import newest_purchase_order, newest_trip_order
from flowmetrics.functions.timebuckets import bucket_start, utc_hour, width_seconds

__all__ = [
    "bucket_start",
    "event_time",
    "newest_purchase_order",
    "newest_trip_order",
    "strict_date",
    "utc_hour",
    "width_seconds",
]
