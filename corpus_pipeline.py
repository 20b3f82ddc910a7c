"""Prepare ``documents`` for training: keep what has a language, drop near copies and benchmark passages, sanitise, mix.

Each stage takes ``(spark, docs, data_dir)``. ``run`` writes every stage's
result to shared storage, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.llm import decontaminate, language, mixing, pii, simhash
from segmint.llm.common import read_corpus, stage


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a recognisable language."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints of 4-word shingles within 4 bits."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, in the texts."""
    return pii.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: pieces of documents in slots that follow the sources' weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", sanitise_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mix."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
