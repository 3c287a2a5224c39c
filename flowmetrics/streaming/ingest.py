"""Streaming ingest of landed JSON event files into an append-only Parquet sink.

Files are read as text in arrival (modification time) order, each non-empty
line is parsed with the declared schema (``flowmetrics.sources.events``) and
the records are appended to Parquet. Progress lives in the checkpoint and the
sink keeps a commit log, so a restart on the same checkpoint continues with
the next unread file: no file is lost or read twice, and readers of the sink
never see files from an interrupted batch. Bad records never stop the stream:
unreadable fields become null and an unreadable time leaves a null timestamp.

Every file that a stream reads costs time and driver memory, so one file per event
does not go beyond some hundred thousand events. :func:`pack_landed_files` bundles landed files
into packs, which the streams read with ``packed=True``, body by body.
"""

import os
import time
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from flowmetrics.sources.events import (
    parse_purchase_lines,
    parse_trip_lines,
    purchase_records_from_files,
    trip_records_from_files,
)

# Trigger used by the purchase ingest when none is given: one micro-batch per 5 s.
PURCHASE_TRIGGER = {"processingTime": "5 seconds"}
# Spark never reads a file that lands with a modification time this much older
# than the newest file's. A backfill or a copy that keeps modification times
# may be years old, so by default no file is too old.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, landing: str, max_files: int | None = None, max_file_age: str = MAX_FILE_AGE, whole_files: bool = False
) -> DataFrame:
    """Lines of files as they land under ``landing`` (a folder or glob), oldest file first.

    Files in subfolders (e.g. one folder per landing day) are included.
    ``max_files`` caps the number of new files admitted per micro-batch; by
    default every file that has landed is admitted, so a backlog never grows.
    Files more than ``max_file_age`` older than the newest one are left out. The
    stream remembers the paths of all younger files on the driver; give a
    shorter age where landing folders are cleared and nothing lands that late.
    With ``whole_files`` each row is the body of a file instead of a line.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
        .option("wholetext", str(whole_files).lower())
    )
    return _throttled(reader, max_files).load(landing)


def pack_landed_files(files: DataFrame, folder: str, packs: int, max_files: int = 0) -> None:
    """Write landed files (``file_name``, ``landed_at``, ``body``) as about ``packs`` Parquet files in a new ``folder``.

    Each pack holds the files of one span of landing times, at most ``max_files`` of
    them if that is given. Packs get modification times in that order, from which a stream
    tells what landed first, so ``folder`` must be a path that this process can reach.
    """
    order = ["landed_at", "file_name"]
    spans = files.select("file_name", "landed_at", "body").repartitionByRange(packs, *order).sortWithinPartitions(*order)
    spans.write.option("maxRecordsPerFile", max_files).parquet(folder)
    # Spark numbers the files by span, and within a span in the order of its rows.
    names = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    newest = time.time_ns()
    for age, name in enumerate(reversed(names)):
        os.utime(os.path.join(folder, name), ns=(newest - age * 1_000_000,) * 2)


def read_packed_stream(
    spark: SparkSession, landing: str, max_packs: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Bodies of landed files (``value``) from packs as they arrive under ``landing``, oldest pack first."""
    reader = spark.readStream.schema("body string").option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    return _throttled(reader, max_packs).parquet(landing).select(F.col("body").alias("value"))


def _throttled(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    if max_files is None:
        return reader
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    return reader.option("maxFilesPerTrigger", str(max_files))


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with one row per digest."""
    for batch in batches:
        digests = batch.column("digest").dictionary_encode().indices
        yield batch.take(pa.array(np.unique(digests.to_numpy(), return_index=True)[1]))


def distinct_bodies(files: DataFrame) -> DataFrame:
    """A stream of file bodies (``value``) without those that came before, byte for byte.

    The query's state keeps a digest of 32 bytes for every distinct body for
    good, so a redelivery is recognised however late it comes, and after a restart
    too. On a long stream, set ``spark.sql.streaming.stateStore.providerClass`` to
    the RocksDB provider, which keeps that state on disk. Copies are dropped
    within each task first, so a body that lands over and over is not gathered
    in one task.
    """
    keyed = files.select(F.unhex(F.sha2("value", 256)).alias("digest"), "value")
    return keyed.mapInArrow(_first_of_each, "digest binary, value string").dropDuplicates(["digest"]).select("value")


def _bodies(spark: SparkSession, landing: str, max_files: int | None, max_file_age: str, packed: bool) -> DataFrame:
    if packed:
        return read_packed_stream(spark, landing, max_files, max_file_age)
    return read_landing_stream(spark, landing, max_files, max_file_age, whole_files=True)


def purchase_stream(
    spark: SparkSession,
    landing: str,
    max_files: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    distinct_files: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Purchase records streaming from a landing folder; with ``distinct_files``, redelivered files add none.

    With ``packed``, the folder holds packs of landed files, and ``max_files`` counts packs.
    """
    if not packed and not distinct_files:
        return parse_purchase_lines(read_landing_stream(spark, landing, max_files, max_file_age))
    files = _bodies(spark, landing, max_files, max_file_age, packed)
    return purchase_records_from_files(distinct_bodies(files) if distinct_files else files, "value")


def trip_stream(
    spark: SparkSession,
    landing: str,
    max_files: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    distinct_files: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Trip records streaming from a landing folder; with ``distinct_files``, redelivered files add none.

    With ``packed``, the folder holds packs of landed files, and ``max_files`` counts packs.
    """
    if not packed and not distinct_files:
        return parse_trip_lines(read_landing_stream(spark, landing, max_files, max_file_age))
    files = _bodies(spark, landing, max_files, max_file_age, packed)
    return trip_records_from_files(distinct_bodies(files) if distinct_files else files, "value")


def append_to_sink(
    records: DataFrame, sink: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append a record stream to a Parquet sink with a checkpoint and start it."""
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest_purchases(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = PURCHASE_TRIGGER,
    max_files: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    distinct_files: bool = False,
    packed: bool = False,
) -> StreamingQuery:
    """Start the purchase ingest: landing JSON files to the Parquet sink."""
    records = purchase_stream(spark, landing, max_files, max_file_age, distinct_files, packed)
    return append_to_sink(records, sink, checkpoint, trigger)


def ingest_trips(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    max_files: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    distinct_files: bool = False,
    packed: bool = False,
) -> StreamingQuery:
    """Start the trip ingest: landing JSON files to the Parquet sink (default trigger)."""
    records = trip_stream(spark, landing, max_files, max_file_age, distinct_files, packed)
    return append_to_sink(records, sink, checkpoint, trigger)
