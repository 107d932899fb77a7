"""Preparing a training corpus in five stages, each over all that the one before kept.

Every stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes each
result as Parquet and reads it again, so a later failure never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import encode_texts
from vitrine.llm.language_id import UNKNOWN, train, with_language
from vitrine.llm.mixing import mix_sources
from vitrine.llm.queries import ranks_path, surrogate_key
from vitrine.llm.similarity_join import distinct_texts
from vitrine.llm.surrogates import with_surrogates
from vitrine.llm.tables import read_table, stored

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents in a recognised language and notes it in lang."""
    marked = with_language(docs, train(docs))
    return (marked.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE))
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every class of near-identical ones, that with the smallest doc_id if any has one."""
    return distinct_texts(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    return (with_surrogates(docs, surrogate_key()).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of small sources until the sources have their target weights."""
    return mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encodes every text."""
    return encode_texts(docs, ranks_path()).withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("private data", without_private_data),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the prepared corpus made from the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
