"""Atomic publishing of live results.

Each update writes a new folder; only after that write has committed is a
version published that lists it. Readers follow the newest version, so they
always see one complete result, never a half-written one. A replayed
micro-batch (after a failure) publishes a newer version for the same batch, and
nothing is overwritten in place.

A result is published whole, or as the rows that changed. In the second case a
version lists several folders, and the newest row of each key counts. Folders are
merged ``MERGED_PARTS`` at a time, so that a history of n updates takes a few folders per
power of that number, and each row is rewritten about as often as there are powers.

A publisher deletes the folders it has made itself once no version needs them. A
version stays readable for ``keep_seconds`` after it was replaced. The last folders of
a run that has ended are left to whoever clears the output folder.
"""

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED_PARTS = 8
KEEP_SECONDS = 600.0
# Number of the version that wrote a row.
_CHANGE = "_change"
_PART = T.StructType([T.StructField("path", T.StringType()), T.StructField("level", T.IntegerType())])
_VERSION = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("parts", T.ArrayType(_PART)),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def _newest_version(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> Row | None:
    """The version published last (optionally of a batch before ``before_batch``)."""
    try:
        options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
        versions = spark.read.schema(_VERSION).options(**options).parquet(f"{out_dir}/_published")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < before_batch)
    return versions.orderBy(F.desc("number")).limit(1).first()


def _newest_rows(spark: SparkSession, parts: Sequence[str], schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key among the changes in ``parts``, with the number of its version."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(_CHANGE, T.LongType())])).parquet(*parts)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), _CHANGE).alias("row"))
    return newest.select("row.*")


class Publisher:
    """Publishes the updates of one live result, one after the other."""

    def __init__(self, spark: SparkSession, out_dir: str, keep_seconds: float = KEEP_SECONDS):
        self._spark, self._out, self._keep = spark, out_dir, keep_seconds
        self._number: int | None = None
        self._parts: list[tuple[str, int]] = []
        self._made: set[str] = set()  # folders of this publisher that are in use
        self._replaced: list[tuple[float, str]] = []  # what to delete, and from when on

    def publish(self, result: DataFrame, batch_id: int) -> None:
        """Make ``result`` the whole current result."""
        self._start(batch_id)
        self._commit([(self._written(result), 0)], batch_id)

    def publish_changes(self, changed: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Make ``changed`` the current rows of their keys; other rows stay as they are."""
        self._start(batch_id)
        parts = [*self._parts, (self._written(changed.withColumn(_CHANGE, F.lit(self._number + 1).cast("long"))), 0)]
        level = 0
        while len(same := [path for path, at in parts if at == level]) >= MERGED_PARTS:
            merged = self._written(_newest_rows(self._spark, same, changed.schema, keys))
            parts = [part for part in parts if part[1] != level] + [(merged, level + 1)]
            level += 1
        self._commit(parts, batch_id)

    def _start(self, batch_id: int) -> None:
        """Go on from what an earlier run has published; its number counts on, whatever the clocks say."""
        if self._number is None:
            newest = _newest_version(self._spark, self._out)
            before = _newest_version(self._spark, self._out, batch_id) if batch_id else None
            self._number = newest["number"] if newest else 0
            self._parts = [tuple(part) for part in before["parts"]] if before else []

    def _written(self, rows: DataFrame) -> str:
        path = f"{self._out}/versions/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._made.add(path)
        return path

    def _commit(self, parts: list[tuple[str, int]], batch_id: int) -> None:
        self._number += 1
        pointer = f"{self._out}/_published/{self._number:012d}-{uuid.uuid4().hex}"
        version = (self._number, int(batch_id), parts, dt.datetime.now(dt.timezone.utc))
        self._spark.createDataFrame([version], _VERSION).coalesce(1).write.parquet(pointer)
        self._delete_replaced()
        # The version before this one is still whole: a replay of this batch would start from it.
        needed = {pointer, *(path for path, _ in parts)}
        self._replaced += [(time.monotonic() + self._keep, path) for path in self._made - needed]
        self._made = (self._made & needed) | {pointer}
        self._parts = parts

    def _delete_replaced(self) -> None:
        now = time.monotonic()
        for _, path in [old for old in self._replaced if old[0] <= now]:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._replaced = [old for old in self._replaced if old[0] > now]


def publish_version(result: DataFrame, out_dir: str, batch_id: int) -> None:
    """Publish ``result`` as a whole, once."""
    Publisher(result.sparkSession, out_dir).publish(result, batch_id)


def read_published(
    spark: SparkSession, out_dir: str, schema: T.StructType, before_batch: int | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """The current published result; an empty table with ``schema`` before the first update.

    ``keys`` are those that the result's changes were published with, if they were.
    """
    version = _newest_version(spark, out_dir, before_batch)
    if version is None:
        return spark.createDataFrame([], schema)
    paths = [part["path"] for part in version["parts"]]
    if keys:
        return _newest_rows(spark, paths, schema, keys).drop(_CHANGE)
    return spark.read.schema(schema).parquet(*paths)
