"""From raw documents to a training mix of token ids, in five stages.

Each stage takes the documents that the one before kept and returns documents
again; the last one returns token ids. ``run`` writes every stage's result to the
checkpoint folder and goes on from there, so a failure costs one stage at most.

    python corpus_pipeline.py /data/corpus /data/tokens
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.llm import byte_bpe, jaccard_join, language, mixing, personal_data
from stoplens.session import build_session, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language, or in none of those that the corpus labels."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, numbers and credentials by their kind."""
    return personal_data.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mixing.mixed_documents(docs, (5, 2, 1))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, lang, source, token_ids and their number."""
    return byte_bpe.encode(docs).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
