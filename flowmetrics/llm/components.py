"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two columns of nodes, in any direction and with repeats. Each
    round hangs the larger neighbours of every node onto the smallest one, then
    the smaller ones; rounds repeat until nothing moves, which takes about as
    many as the logarithm of the longest path. No task needs all links of a
    node: minima are pre-aggregated and joined back.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    # Each link once, from the larger node to the smaller.
    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = saved(ordered.where("node != root").distinct(), "stars")
    state = _state(stars)
    while state[0]:
        stars = saved(_small_stars(_large_stars(stars)), "stars")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_stars(stars: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour, or to itself."""
    # The larger neighbours of a node are the rows in which it is the root.
    smaller = stars.groupBy("node").agg(F.min("root").alias("least")).withColumnRenamed("node", "middle")
    joined = stars.withColumnRenamed("root", "middle").join(smaller, "middle", "left")
    return joined.select("node", F.coalesce("least", "middle").alias("root")).distinct()


def _small_stars(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = stars.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return others.union(least).distinct()
