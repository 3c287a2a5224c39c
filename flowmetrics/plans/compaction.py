"""Rewrites of the trip sink for readers: few large files, one folder per day.

The folder that a sink is compacted into holds::

    rows/load=<name>/event_date=<day>   records of the days that a compaction wrote
    files/load=<name>                   sink files that it read
    days/load=<name>                    for every day so far, the folder that holds it
    loads                               finished compactions, one row each

A compaction counts once its row is in ``loads``, which is written last. Readers of
an earlier state keep their files: replaced days stay until the owner clears them.
Run one compaction at a time.
"""

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions import bucket_start
from flowmetrics.schemas import TRIP_SCHEMA, flat_schema
from flowmetrics.sources import read_snapshot

DATED_TRIP_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("event_date", T.DateType())])
_LOADS = flat_schema("number BIGINT, load STRING")
_FILES = flat_schema("file STRING")
_DAYS = flat_schema("event_date DATE, load STRING")


def _loads(spark: SparkSession, out: str) -> list[str]:
    """Names of the finished compactions, oldest first."""
    try:
        rows = spark.read.schema(_LOADS).parquet(f"{out}/loads").orderBy("number").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row["load"] for row in rows]


def _read_days(spark: SparkSession, out: str, days: DataFrame | None) -> DataFrame:
    """Records of ``days`` (event_date, load), which has one row for each day."""
    folders = [
        f"{out}/rows/load={load}/event_date={day or '__HIVE_DEFAULT_PARTITION__'}" for day, load in (days.collect() if days else [])
    ]
    if not folders:
        return spark.createDataFrame([], DATED_TRIP_SCHEMA)
    reader = spark.read.schema(DATED_TRIP_SCHEMA).option("basePath", f"{out}/rows")
    return reader.parquet(*folders).select(*DATED_TRIP_SCHEMA.fieldNames())


def read_compacted_trips(spark: SparkSession, out: str) -> DataFrame:
    """The compacted table: all trip records with ``event_date``, the UTC day of the trip (null where its time is)."""
    loads = _loads(spark, out)
    return _read_days(spark, out, spark.read.schema(_DAYS).parquet(f"{out}/days/load={loads[-1]}") if loads else None)


def compact_trips(spark: SparkSession, sink: str, out: str) -> DataFrame:
    """Bring the compacted table in ``out`` up to date with a trip sink, and return it.

    Only sink files that are committed and new since the last compaction are
    read, and only the days that they have records of are written again. The
    sink stays as it is.
    """
    loads = _loads(spark, out)
    files = spark.createDataFrame([(file,) for file in read_snapshot(spark, sink, TRIP_SCHEMA).inputFiles()], _FILES)
    if loads:
        known = spark.read.schema(_FILES).parquet(*[f"{out}/files/load={load}" for load in loads])
        files = files.join(known, "file", "left_anti")
    new = [row["file"] for row in files.collect()]
    if not new:
        return read_compacted_trips(spark, out)

    seconds = F.unix_seconds(bucket_start(F.col("timestamp"), "1 day"))
    arrived = spark.read.schema(TRIP_SCHEMA).option("ignoreCorruptFiles", "true").parquet(*map(unquote, new))
    arrived = arrived.withColumn("event_date", F.date_from_unix_date((seconds / 86400).cast("int")))
    load = f"{len(loads) + 1:06d}-{uuid.uuid4().hex}"
    days = spark.createDataFrame(arrived.select("event_date").distinct().collect(), "event_date DATE")
    current = days.withColumn("load", F.lit(load))
    if loads:
        before = spark.read.schema(_DAYS).parquet(f"{out}/days/load={loads[-1]}")
        same_day = before["event_date"].eqNullSafe(days["event_date"])
        arrived = arrived.unionByName(_read_days(spark, out, before.join(days, same_day, "left_semi")))
        current = current.unionByName(before.join(days, same_day, "left_anti"))
    # Rebalancing gives each day few large files, and splits days that hold many rows.
    arrived.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{out}/rows/load={load}")
    spark.createDataFrame([(file,) for file in new], _FILES).coalesce(1).write.parquet(f"{out}/files/load={load}")
    current.coalesce(1).write.parquet(f"{out}/days/load={load}")
    spark.createDataFrame([(len(loads) + 1, load)], _LOADS).coalesce(1).write.mode("append").parquet(f"{out}/loads")
    return read_compacted_trips(spark, out)
