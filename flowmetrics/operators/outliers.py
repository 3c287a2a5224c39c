"""Trips that cost far more than others of their kind over the same distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.quantiles import exact_quantiles
from flowmetrics.operators.trips import valid_trips
from flowmetrics.sources.scratch import saved

# A fare is abnormal this many quartile distances above the upper quartile.
FENCE = 3.0
# Excess up to one currency unit is rounding, also where all other fares lie on the line.
LEAST_EXCESS = 1.0


def fare_outliers(trips: DataFrame) -> DataFrame:
    """Trips whose fare is abnormally high for their distance and vehicle type, with ``expected_fare``.

    For each vehicle type, ``expected_fare`` is the least-squares line of fare on
    distance over all its trips. A trip is returned if its fare exceeds that by more
    than the upper quartile of all such differences plus three times the distance
    between the quartiles. Trips without a time, type, distance or fare take no part,
    nor do types whose trips all have one distance; low fares are never returned.
    """
    usable = valid_trips(trips).dropna(subset=["vehicle_type", "distance", "fare"])
    usable = saved(usable, "priced-trips")
    lines = usable.groupBy("vehicle_type").agg(
        F.regr_slope("fare", "distance").alias("slope"),
        F.avg("distance").alias("mean_distance"),
        F.avg("fare").alias("mean_fare"),
        (F.min("distance") < F.max("distance")).alias("sloped"),
    )
    expected = F.col("mean_fare") + F.col("slope") * (F.col("distance") - F.col("mean_distance"))
    priced = usable.join(lines.where("sloped"), "vehicle_type").select(*usable.columns, expected.alias("expected_fare"))
    priced = saved(priced.withColumn("excess", F.col("fare") - F.col("expected_fare")), "expected-fares")
    quartiles = exact_quantiles(priced, "vehicle_type", "excess", (0.25, 0.75))
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    abnormal = (F.col("excess") > LEAST_EXCESS) & (F.col("excess") > high + FENCE * (high - low))
    return priced.join(quartiles, "vehicle_type").where(abnormal).select(*usable.columns, "expected_fare")
