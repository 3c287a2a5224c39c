"""Purchases and trips side by side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import bucket_start


def city_hourly_activity(purchases: DataFrame, trips: DataFrame) -> DataFrame:
    """Purchases, revenue, trips and total fare per city and UTC hour.

    A trip counts for the city that its location names, by exact text. Records
    without a time or a city are left out; a side without records in an hour
    gives zeros. Both sides are stacked and grouped once, so neither multiplies
    the other and only partial sums are shuffled.
    """

    def side(df: DataFrame, city: str, amount: str, is_trip: bool) -> DataFrame:
        kept = df.filter(F.col("timestamp").isNotNull() & F.col(city).isNotNull())
        hour = bucket_start(F.col("timestamp"), "1 hour").alias("hour_start")
        return kept.select(F.col(city).alias("city"), hour, F.lit(is_trip).alias("is_trip"), F.col(amount).alias(amount))

    both = side(purchases, "city", "price", False).unionByName(side(trips, "location", "fare", True), allowMissingColumns=True)
    is_trip: Column = F.col("is_trip")
    return both.groupBy("city", "hour_start").agg(
        F.count_if(~is_trip).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.count_if(is_trip).alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("bigint").alias("total_fare"),
    )
