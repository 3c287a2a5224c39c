"""Cleaning of raw sales lines.

The job's rules, in order, each applied to the survivors of the one before:

1. ``duplicate``        – lines repeated exactly (all seven cells equal after
   parsing; null equals null and NaN equals NaN) are kept once. Lines sharing
   only a transaction id, such as corrections, all stay.
2. ``missing_required`` – transaction_id, customer_id, price or quantity is
   null, or price is NaN. Product and category may be missing.
3. ``not_positive``     – price or quantity is not above zero.
4. ``bad_date``         – transaction_date is not a real day written exactly
   ``yyyy-MM-dd``.

Survivors get ``transaction_date`` as a date and ``total_amount = price *
quantity`` (unrounded).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowmetrics.functions import strict_date
from flowmetrics.schemas import SALES_COLUMNS

REQUIRED_COLUMNS = ("transaction_id", "customer_id", "price", "quantity")
POSITIVE_COLUMNS = ("price", "quantity")
REJECT_RULES = ("duplicate", "missing_required", "not_positive", "bad_date")


@dataclass(frozen=True)
class CleaningAudit:
    raw_count: int
    clean_count: int

    @property
    def removed_count(self) -> int:
        return self.raw_count - self.clean_count


def _present(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) if col == "price" else c.isNotNull()


def _positive(col: str) -> Column:
    c = F.col(col)
    return (c > 0) & ~F.isnan(c)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row, comparing every column.

    Planned as a hash aggregate with a map-side partial step, so repeated
    copies collapse before the shuffle even when one row is very frequent.
    """
    return df.dropDuplicates()


def require(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (NaN counts as missing)."""
    return df.dropna(how="any", subset=list(cols))


def keep_positive(df: DataFrame, cols: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows whose ``cols`` are all strictly above zero (null and NaN fail)."""
    cond = F.lit(True)
    for col in cols:
        cond = cond & _positive(col)
    return df.filter(cond)


def parse_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Parse ``col`` strictly as ``yyyy-MM-dd`` into a date and drop rows that fail."""
    return df.withColumn(col, strict_date(F.col(col))).filter(F.col(col).isNotNull())


def with_total_amount(df: DataFrame) -> DataFrame:
    """Add ``total_amount = price * quantity`` as an unrounded double."""
    return df.withColumn("total_amount", F.col("price") * F.col("quantity"))


def normalize_measures(df: DataFrame) -> DataFrame:
    """Recast a clean table read back from storage and drop rows without a total.

    ``total_amount`` becomes a double and ``quantity`` an int; values that do
    not convert turn null, and rows with a null total are dropped.
    """
    return (
        df.withColumn("total_amount", F.col("total_amount").try_cast("double"))
        .withColumn("quantity", F.col("quantity").try_cast("int"))
        .filter(F.col("total_amount").isNotNull())
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Apply all cleaning rules and add line totals: raw lines to clean rows."""
    return (
        raw.transform(drop_exact_duplicates)
        .transform(require)
        .transform(keep_positive)
        .transform(parse_dates)
        .transform(with_total_amount)
    )


def audited_clean_sales(raw: DataFrame) -> tuple[DataFrame, Callable[[], CleaningAudit]]:
    """:func:`clean_sales`, and a function that gives its row counts once the result is written.

    The counts are gathered with ``observe`` during that write, so they cost no
    extra pass over the data.
    """
    lines, rows = Observation("sales_lines"), Observation("sales_clean")
    distinct = (
        raw.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .observe(lines, F.coalesce(F.sum("copies"), F.lit(0)).alias("count"))
        .drop("copies")
    )
    clean = distinct.transform(require).transform(keep_positive).transform(parse_dates).transform(with_total_amount)
    clean = clean.observe(rows, F.count(F.lit(1)).alias("count"))
    return clean, lambda: CleaningAudit(int(lines.get["count"]), int(rows.get["count"]))


def _first_failed_rule() -> Column:
    required = F.lit(True)
    for col in REQUIRED_COLUMNS:
        required = required & _present(col)
    positive = F.lit(True)
    for col in POSITIVE_COLUMNS:
        positive = positive & _positive(col)
    return (
        F.when(~required, F.lit("missing_required"))
        .when(~positive, F.lit("not_positive"))
        .when(strict_date(F.col("transaction_date")).isNull(), F.lit("bad_date"))
    )


def _line_fates(raw: DataFrame) -> DataFrame:
    """One row per distinct line: its number of copies and the rule that removes it."""
    return (
        raw.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("copies", _first_failed_rule().alias("rule"))
    )


def _fate_totals(raw: DataFrame) -> DataFrame:
    fates = _line_fates(raw)

    def removed_by(rule: str) -> Column:
        return F.count(F.when(F.col("rule") == rule, F.lit(1)))

    return fates.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_count"),
        F.count(F.when(F.col("rule").isNull(), F.lit(1))).alias("clean_count"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate"),
        removed_by("missing_required").alias("missing_required"),
        removed_by("not_positive").alias("not_positive"),
        removed_by("bad_date").alias("bad_date"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: ``raw_count``, ``clean_count`` and ``removed_count`` (their difference).

    Computed in a single pass with one shuffle: lines are grouped by all
    columns (the deduplication) and each distinct line is classified once.
    """
    return _fate_totals(raw).select(
        F.col("raw_count").cast("bigint").alias("raw_count"),
        F.col("clean_count").cast("bigint").alias("clean_count"),
        (F.col("raw_count") - F.col("clean_count")).cast("bigint").alias("removed_count"),
    )


def rejects_by_rule(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, applied in the job's order.

    Four rows ``(rule, removed_rows)``; they add up to ``removed_count`` of
    :func:`cleaning_audit`.
    """
    totals = _fate_totals(raw)
    per_rule = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("removed_rows"))
            for rule in REJECT_RULES
        ]
    )
    return totals.select(F.inline(per_rule))
