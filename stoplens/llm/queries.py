"""Runs of the text operators on a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.llm import byte_bpe, jaccard_join, language, masked_lm, mixing, neighbours, personal_data, phrases, repeats, repetition


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, shares and verdict of every document."""
    return repetition.repetition_quality(_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs, profiles, "doc_id", "text", held_out.alias("held_out"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of what they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 5, 2, 1 (repeating) takes from every document."""
    return mixing.words_taken(_table(spark, data_dir, "documents"), (5, 2, 1))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the words of every document fit their neighbours, by a network trained on all documents."""
    docs = _table(spark, data_dir, "documents")
    return masked_lm.score(docs, masked_lm.train(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each hundredth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the passages of 50 words and more that an earlier one has, as a hash of its words."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
