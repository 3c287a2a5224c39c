""""Newest first" orderings with full tie-breaks.

Event times have one-second resolution and trip ids repeat, so sorting by the
time alone (or by the id alone) would make "the newest n rows" depend on
partitioning. These orderings break every tie on the remaining columns, so
the result is the same under any plan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_trip_order() -> list[Column]:
    """Timestamp descending, trip_id descending (nulls last), then the rest ascending."""
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("trip_id").desc_nulls_last(),
        F.col("vehicle_type").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
        F.col("distance").asc_nulls_first(),
        F.col("fare").asc_nulls_first(),
    ]


def newest_purchase_order() -> list[Column]:
    """Timestamp descending (nulls last), then every other column ascending."""
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("user_id").asc_nulls_first(),
        F.col("product").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    ]
