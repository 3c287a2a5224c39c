"""Reports that apply each operator to the whole tables of a data folder.

Every function takes the session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document or page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import (
    centroids,
    fingerprints,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_text,
    sentence_pieces,
    simhash,
    source_mix,
    token_counts,
)
from flowmetrics.llm.vectors import whole_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, _table(spark, folder, "labels"))
    return quality_rules.judged(docs, rules)


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mix.mixed_words(_table(spark, folder, "documents"))


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, each decoded again and compared."""
    return sentence_pieces.encoded(_table(spark, folder, "documents"), sentence_pieces.read_model())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and greedy longest-match tokens of every document."""
    return token_counts.token_counts(_table(spark, folder, "documents"), token_counts.read_vocabulary())


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a classifier trained on labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality_classifier.scored(docs, quality_classifier.train(docs, _table(spark, folder, "labels")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, how near it is to an edited and to another text, and its group of near copies."""
    return fingerprints.compared(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in 400-byte strings that occur elsewhere too."""
    return repeated_text.repeated_bytes(_table(spark, folder, "documents"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    pieces = packing.document_pieces(_table(spark, folder, "documents"))
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding of 64 components, after ten rounds around eight centroids."""
    return centroids.clustered(whole_vectors(_table(spark, folder, "embeddings"), 1024, dimensions=64))
