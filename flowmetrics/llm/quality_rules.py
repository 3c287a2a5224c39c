"""Quality rules: text statistics, and a decision list learned from labelled documents.

Everything here is a DataFrame expression or aggregate. The list is learned by
sequential covering: a rule is a conjunction of thresholds that grows while it
separates the labels better, is pruned on rows it was not grown on, and takes
the rows it covers out of the next rule's reach.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Shares of a text's statistics that rules may test.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "symbol_share": lambda s: s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1)),
    "capital_share": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "repeat_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "duplicate_lines_per_word": lambda s: s["n_dup_lines"] / F.greatest(s["n_words"], F.lit(1)),
    "mean_word_length": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space (null: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return bind(
        trimmed,
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")),
    )


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the words they
    cover are then counted along the positions, overlaps once.
    """
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
            ),
        ),
    )

    def repeated(ordered: Column) -> Column:
        hit = F.filter(
            ordered,
            lambda w, k: F.coalesce(F.get(ordered, k - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(ordered, k + 1)["h"] == w["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(hit, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.coalesce(F.least(F.get(starts, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g)

    found = bind(bind(F.sort_array(windows), repeated), covered)
    return F.coalesce(found, F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in three-word windows found twice or more;
    ``n_capitals``: A to Z.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return bind(
        text_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            _count_of(text, CAPITALS).cast("long").alias("n_capitals"),
        ),
    )


def fails_minimum(stats: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or made mostly of repeated word windows."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])


@dataclass(frozen=True)
class Threshold:
    """``feature > limit`` or, if not ``above``, ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, value: Column) -> Column:
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Threshold, ...]


def _all_hold(rule: Rule, value_of: Callable[[str], Column]) -> Column:
    result = F.lit(True)
    for test in rule:
        result = result & test.holds(value_of(test.feature))
    return result


def passes(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects the text."""
    verdict = None
    for rule in rules:
        holds = _all_hold(rule, lambda name: FEATURES[name](stats))
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_rules: int = 8,
    max_tests: int = 3,
    min_precision: float = 0.9,
    min_covered: int = 5,
    bins: int = 64,
) -> list[Rule]:
    """Learn rules that recognise documents labelled ``quality = 0``.

    Uses at most ``max_rows`` labelled documents, those with the smallest hash
    of their id. Two thirds of them grow rules, the rest prune and judge them:
    a rule counts only if at least ``min_precision`` of what it covers there is
    labelled bad. Null ids, texts or labels are left out; without labels of
    both kinds there are no rules.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The sample has max_rows rows at most, so it is small enough to broadcast.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
    measured = texts.select(
        (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("judge"),
        bind(
            text_statistics(F.col("text")),
            lambda s: F.struct(*[FEATURES[name](s).alias(name) for name in FEATURES], fails_minimum(s).alias("failed")),
        ).alias("m"),
    )
    rows = saved(measured.select("bad", "judge", "m.*"), "labelled-statistics").where(~F.col("failed"))
    cuts = [i / bins for i in range(bins + 1)]
    edges = rows.agg(*[F.percentile_approx(name, cuts, 10_000).alias(name) for name in FEATURES]).first()
    limits = {name: sorted(set(edges[name] or [])) for name in FEATURES}

    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule = _grown(left.where(~F.col("judge")), limits, max_tests, min_covered)
        rule = _pruned(left.where("judge"), rule, min_precision, min_covered) if rule else ()
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all_hold(rule, F.col))
    return rules


def _edges_below(feature: str, edges: list[float]) -> Column:
    limits = F.array(*[F.lit(e) for e in edges]).cast("array<double>")
    return F.size(F.filter(limits, lambda edge: edge < F.col(feature)))


def _grown(rows: DataFrame, limits: dict[str, list[float]], max_tests: int, min_covered: int) -> Rule:
    """Add the threshold with the highest information gain until none is left to gain."""
    rule: Rule = ()
    while len(rule) < max_tests:
        # Per feature and bin, the rows and the bad rows: a table that the number of bins bounds.
        places = F.array(
            *[F.struct(F.lit(name).alias("feature"), _edges_below(name, limits[name]).alias("bin")) for name in limits]
        )
        counts = (
            rows.where(_all_hold(rule, F.col))
            .select("bad", F.explode(places).alias("at"))
            .groupBy("at.feature", "at.bin")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))
            .collect()
        )
        best = _best_threshold(counts, limits, min_covered)
        if best is None:
            break
        rule = (*rule, best)
    return rule


def _best_threshold(counts: list, limits: dict[str, list[float]], min_covered: int) -> Threshold | None:
    best, gain = None, 1e-9
    for name, edges in limits.items():
        own = {r["bin"]: (r["bad"], r["all"]) for r in counts if r["feature"] == name}
        bad, total = sum(b for b, _ in own.values()), sum(n for _, n in own.values())
        if not bad or bad == total:
            continue
        below_bad = below = 0
        for k, edge in enumerate(edges):  # bin k holds the values in (edges[k-1], edges[k]]
            below_bad, below = below_bad + own.get(k, (0, 0))[0], below + own.get(k, (0, 0))[1]
            for above, b, n in ((False, below_bad, below), (True, bad - below_bad, total - below)):
                if b >= min_covered and (won := b * (math.log2(b / n) - math.log2(bad / total))) > gain:
                    # Halfway to the next limit, so that texts just past the sample's own stay on their side.
                    best, gain = Threshold(name, above, (edge + edges[min(k + 1, len(edges) - 1)]) / 2), won
    return best


def _pruned(rows: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The shortest leading part of the rule that does best on rows it was not grown on."""
    parts = [rule[: k + 1] for k in range(len(rule))]
    sums = []
    for k, part in enumerate(parts):
        covered = _all_hold(part, F.col).cast("int")
        sums += [F.sum(covered).alias(f"all{k}"), F.sum(covered * F.col("bad")).alias(f"bad{k}")]
    found = rows.agg(*sums).first()
    worth, best = 0.0, ()
    for k, part in enumerate(parts):
        bad, total = found[f"bad{k}"] or 0, found[f"all{k}"] or 0
        if bad >= min_covered and bad / total >= min_precision and (2 * bad - total) / total > worth:
            worth, best = (2 * bad - total) / total, part
    return best


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: ``doc_id``, its statistics, ``base_failed`` and ``kept``.

    Every row gets one result, repeated rows included. A null or empty text has
    no words and fails the minimum. Other columns are not read.
    """
    result = bind(
        text_statistics(F.col("text")),
        lambda s: F.struct(
            *[s[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            fails_minimum(s).alias("base_failed"),
            (~fails_minimum(s) & passes(rules, s)).alias("kept"),
            s["n_capitals"].alias("n_capitals"),
        ),
    )
    return docs.select("doc_id", result.alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the minimum and the rules, with all their columns."""
    return docs.where(bind(text_statistics(F.col("text")), lambda s: ~fails_minimum(s) & passes(rules, s)))
