"""Atomic, replay-safe publishing of live results. The rows are made up for the test."""

import os
import random

from flowmetrics.schemas import flat_schema
from flowmetrics.streaming import publish
from flowmetrics.streaming.publish import Publisher, publish_version, read_published

SCHEMA = flat_schema("key STRING, n BIGINT")


def test_newest_version_wins_and_replays_supersede(spark, tmp_path):
    out = str(tmp_path / "result")
    assert read_published(spark, out, SCHEMA).count() == 0  # nothing published yet
    publish_version(spark.createDataFrame([("a", 1)], SCHEMA), out, 0)
    publish_version(spark.createDataFrame([("a", 2)], SCHEMA), out, 1)
    publish_version(spark.createDataFrame([("a", 3)], SCHEMA), out, 1)  # a replay of batch 1
    assert [tuple(r) for r in read_published(spark, out, SCHEMA).collect()] == [("a", 3)]
    assert [tuple(r) for r in read_published(spark, out, SCHEMA, before_batch=1).collect()] == [("a", 1)]


def test_empty_results_are_published_too(spark, tmp_path):
    out = str(tmp_path / "result")
    publish_version(spark.createDataFrame([("a", 1)], SCHEMA), out, 0)
    publish_version(spark.createDataFrame([], SCHEMA), out, 1)
    assert read_published(spark, out, SCHEMA).count() == 0


def bytes_under(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_folders_stay_few_over_a_hundred_updates(spark, tmp_path):
    whole, changes = str(tmp_path / "whole"), str(tmp_path / "changes")
    publishers = Publisher(spark, whole, keep_seconds=0), Publisher(spark, changes, keep_seconds=0)
    rng, want, reading = random.Random(1), {}, None
    for batch in range(100):
        new = {rng.choice("abcdefghijkl"): batch, None: -batch}
        want |= new
        rows = spark.createDataFrame(list(new.items()), SCHEMA)
        publishers[0].publish(rows, batch)
        publishers[1].publish_changes(rows, ["key"], batch)
        if reading:  # it was opened one update ago, and is read only now
            assert dict(reading[0].collect()) == reading[1]
        reading = read_published(spark, changes, SCHEMA, keys=["key"]), dict(want) if batch % 25 == 7 else None
        reading = reading if reading[1] else None
    assert dict(read_published(spark, whole, SCHEMA).collect()) == new
    assert dict(read_published(spark, changes, SCHEMA, keys=["key"]).collect()) == want
    for out, most in ((whole, 3), (changes, 3 * publish.MERGED_PARTS)):
        assert len(os.listdir(f"{out}/_published")) <= 3 and len(os.listdir(f"{out}/versions")) <= most


def test_changes_go_on_after_a_restart_and_a_replay(spark, tmp_path):
    out = str(tmp_path / "result")

    def update(publisher, rows, batch):
        publisher.publish_changes(spark.createDataFrame(rows, SCHEMA), ["key"], batch)

    first = Publisher(spark, out, keep_seconds=0)
    update(first, [("a", 1), ("b", 1)], 0)
    update(first, [("a", 2)], 1)
    again = Publisher(spark, out, keep_seconds=0)
    update(again, [("a", 2)], 1)
    update(again, [("c", 3)], 2)
    assert dict(read_published(spark, out, SCHEMA, keys=["key"]).collect()) == {"a": 2, "b": 1, "c": 3}
    anew = Publisher(spark, out)  # on a fresh checkpoint
    update(anew, [("z", 9)], 0)
    assert dict(read_published(spark, out, SCHEMA, keys=["key"]).collect()) == {"z": 9}


def test_what_is_written_follows_the_changes(spark, tmp_path):
    out = str(tmp_path / "result")
    publisher = Publisher(spark, out)
    publisher.publish_changes(spark.range(200_000).selectExpr("cast(id as string) as key", "id as n"), ["key"], 0)
    before = bytes_under(out)
    publisher.publish_changes(spark.createDataFrame([("7", 0)], SCHEMA), ["key"], 1)
    assert bytes_under(out) - before < before / 50
