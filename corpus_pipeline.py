"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before kept, and the
folder of the companion tables. It returns documents again; the last stage
returns their token ids. ``run`` writes each result as Parquet and reads it back,
so a failure repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.llm import quality_rules, repeated_text, sentence_pieces, simhash, source_mix
from flowmetrics.llm.scratch import saved

PASSAGE_BYTES = 200  # passages of more than 50 words are hardly ever shorter


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the minimum or a rule learned from the labels."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good(docs, rules)


def near_unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.near_unique(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts, from about 50 words on."""
    return repeated_text.without_repeats(docs, PASSAGE_BYTES)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in proportion to its weight; documents repeat where a source is taken more than once."""
    return source_mix.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentence_pieces.encoded(docs, sentence_pieces.read_model())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", near_unique),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
