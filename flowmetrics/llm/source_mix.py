"""Mix sources to target weights, with a weighted random order inside each source.

A source first gives whole passes over all its documents; what is then left of
its target comes from a part pass. For that, each document draws an exponential
key divided by its quality weight, so better documents tend to come first, and
documents are taken in key order up to the target. The draw is a hash of the
document, so a rerun takes the same ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

KEY_BINS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A cheap quality weight from 0.1 to 1: the share of characters that are no digit, ASCII symbol or capital."""
    plain = F.length(F.translate(text, "0123456789#*$%&|<>!?=+_~^/\\[]{}ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.coalesce(F.greatest(plain / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)), F.lit(0.1))


def _draw(doc_id: Column, text: Column, quality: Column, seed: int) -> Column:
    """An exponential draw with the weight as its rate, as (key, hash); the hash breaks ties."""
    h = F.xxhash64(F.lit(seed), doc_id, text)
    uniform = (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(float(2**53))
    return F.struct((-F.ln(uniform) / F.greatest(quality, F.lit(1e-9))).alias("key"), h.alias("tie"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Targets per source from (source, source_size): one row per source, so small beside the documents.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight. No target exceeds ``max_epochs`` times its
    source's size; what is cut off goes to the others by weight, until none is
    above. Sources reach their limit in the order of limit to weight, so a
    running sum in that order finds the common level at once.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighted = weighted.withColumn("limit", max_epochs * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # The first source that stays within its limit once all before it are at theirs.
    within = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    return (
        weighted.withColumn("place", F.row_number().over(by_ratio))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.min(within).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """(drawn, plan): the measured documents and, per source, how much of it to take.

    ``drawn`` has doc_id, source, size and draw for each row of ``docs``.
    ``plan`` has source, source_size, target, epochs (whole passes) and last
    (the largest draw that the part pass still takes, or null). The key range is
    cut into bins, so that the running sum of a source that holds a third of
    all rows is spread over many tasks.
    """
    drawn = saved(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            _draw(F.col("doc_id"), F.col("text"), letter_share(F.col("text")), seed).alias("draw"),
        ).withColumn("bin", F.floor((1 - F.exp(-F.col("draw.key"))) * KEY_BINS).cast("int")),
        "mix-draws",
    )
    bins = saved(drawn.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-12), F.lit(0)).cast("int")
    )
    targets = saved(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    # The bin in which each source's part pass ends, with the words before it.
    until = Window.partitionBy("source").orderBy("bin")
    ends = (
        bins.withColumn("before", F.sum("size").over(until) - F.col("size"))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size") + 1e-6))
        .groupBy("source")
        .agg(F.max_by(F.struct("bin", "before", "rest"), "bin").alias("end"))
        .select(F.col("source").alias("s"), "end.*")
        .withColumnRenamed("bin", "end_bin")
    )
    # Take a document if that brings the sum nearer to the target.
    inside = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        drawn.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("end_bin")))
        .withColumn("sum", F.col("before") + F.sum("size").over(inside))
        .groupBy("source", "end_bin")
        .agg(F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("last"))
        .select(F.col("source").alias("s"), "end_bin", "last")
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", "end_bin", "last"
    )
    return drawn, saved(plan, "mix-plan")


def _times(draw: Column, key_bin: Column) -> Column:
    """How often the mix takes a document, beside its source's plan."""
    part = (key_bin < F.col("end_bin")) | ((key_bin == F.col("end_bin")) & (draw <= F.col("last")))
    return F.col("epochs") + F.coalesce(part, F.lit(False)).cast("int")


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and taken, the words that the mix takes of it.

    Null and empty texts have size 0. A null source is a source of its own.
    Rows that agree in id and text are taken or left together.
    """
    drawn, plan = plan_mix(docs, **options)
    joined = drawn.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    times = _times(F.col("draw"), F.col("bin"))
    return joined.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source", times.alias("times")
    )


def mixed(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns, each as often as it is taken."""
    _, plan = plan_mix(docs, seed=seed, **options)
    plan = plan.select(F.struct("source", "epochs", "end_bin", "last").alias("mix_plan"))
    draw = _draw(docs["doc_id"], docs["text"], letter_share(docs["text"]), seed)
    marked = docs.select(F.struct("*").alias("row"), draw.alias("draw"))
    joined = marked.join(plan, F.col("row.source").eqNullSafe(F.col("mix_plan.source"))).select("row", "draw", "mix_plan.*")
    key_bin = F.floor((1 - F.exp(-F.col("draw.key"))) * KEY_BINS).cast("int")
    copies = F.array_repeat(F.lit(1), _times(F.col("draw"), key_bin))
    return joined.select("row", F.explode(copies)).select("row.*")
