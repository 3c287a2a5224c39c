"""Strict, session-independent parsing of dates and event times.

Both parsers return null instead of failing, so a bad value never stops a
job or a stream; callers decide whether to drop the row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end: Java's $ would also accept a trailing newline.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def strict_date(text: Column) -> Column:
    """Date from text written exactly ``yyyy-MM-dd`` naming a real day, else null.

    ``2024-02-29`` parses; ``2023-02-29``, ``2024-1-5``, ``2024/01/05`` and a
    day followed by a time do not.
    """
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def event_time(text: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), else null.

    The wall-clock text is read as UTC whatever the session time zone is, and
    impossible days such as ``2024-02-30`` give null.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(_EVENT_TIME_TEXT),
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2),
            F.lit("UTC"),
        ),
    )
