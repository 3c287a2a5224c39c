"""Products that the same customers buy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.sources.scratch import saved

# A customer's products are paired in blocks of about this many.
BLOCK_PRODUCTS = 256


def _pairs(baskets: DataFrame, block_products: int) -> DataFrame:
    """(product_a, product_b), once for every customer who bought both.

    A customer with many products, such as a shared guest account, has them dealt
    to blocks, and each pair of blocks is a group of its own: no task builds all
    pairs of that customer.
    """
    sizes = baskets.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block_products).alias("blocks"))
    large = sizes.where("blocks > 1")
    dealt = baskets.join(large, "customer_id", "left").select(
        "customer_id", "product", F.coalesce("blocks", F.lit(1)).alias("blocks"), F.pmod(F.xxhash64("product"), F.coalesce("blocks", F.lit(1))).alias("own")
    )
    each = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    first, second = F.least("own", "other"), F.greatest("own", "other")
    groups = each.groupBy("customer_id", first.alias("first"), second.alias("second")).agg(
        F.collect_list(F.when(F.col("own") == first, F.col("product"))).alias("left"),
        F.collect_list(F.when(F.col("own") == second, F.col("product"))).alias("right"),
    )
    one = groups.select("first", "second", "right", F.explode("left").alias("a"))
    both = one.select("first", "second", "a", F.explode("right").alias("b")).where("first < second or a < b")
    return both.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def bought_together(clean: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that at least one customer bought both of: ``(product_a, product_b, customers, lift)``.

    ``customers`` is the number of such customers. ``lift`` compares it with chance:
    above 1, buyers of one product buy the other more often than customers at
    large. Product names compare as exact text, ``product_a`` being the smaller, and rows
    without a product are left out. How often or when a customer bought does not matter.
    """
    baskets = saved(clean.where("product is not null").select("customer_id", "product").distinct(), "baskets")
    everyone = baskets.select("customer_id").distinct().count()
    buyers = saved(baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")), "buyers")
    counts = _pairs(baskets, block_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("a", "b"):
        counts = counts.join(buyers.toDF(f"product_{side}", f"buyers_{side}"), f"product_{side}")
    lift = F.col("customers") * F.lit(float(everyone)) / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return counts.select("product_a", "product_b", "customers", lift.alias("lift"))
