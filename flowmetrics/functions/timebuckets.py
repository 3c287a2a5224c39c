"""Epoch-aligned time buckets and UTC calendar parts.

Buckets are computed with integer arithmetic on epoch microseconds, so they
do not depend on the session time zone and stay inside whole-stage codegen.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_WIDTH_TEXT = re.compile(r"^\s*(\d+)\s*(second|minute|hour|day)s?\s*$")

SECONDS_PER_DAY = 86400


def width_seconds(width: str | int) -> int:
    """Bucket width in seconds from ``"10 seconds"``, ``"1 minute"`` or an int."""
    if isinstance(width, int):
        seconds = width
    else:
        match = _WIDTH_TEXT.match(width.lower())
        if not match:
            raise ValueError(f"unsupported bucket width: {width!r}")
        seconds = int(match.group(1)) * _UNITS[match.group(2)]
    if seconds <= 0 or SECONDS_PER_DAY % seconds:
        raise ValueError(f"bucket width must divide a day, got {seconds} s")
    return seconds


def bucket_start(ts: Column, width: str | int) -> Column:
    """Start of the ``[start, start + width)`` bucket holding ``ts``, aligned to the epoch."""
    width_us = width_seconds(width) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
