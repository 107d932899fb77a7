"""Corpus jobs: each reads its tables under ``root`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import encode_texts
from vitrine.llm.centroids import centroid_digests, cluster_vectors
from vitrine.llm.fill_middle import fill_middle, restored
from vitrine.llm.hyper_minhash import near_duplicates
from vitrine.llm.language_id import train, with_language
from vitrine.llm.mixing import mix_sources
from vitrine.llm.neural_lm import score_texts
from vitrine.llm.quality import rule_quality
from vitrine.llm.sharding import shard_texts
from vitrine.llm.similarity_join import similar_texts
from vitrine.llm.surrogates import with_surrogates
from vitrine.llm.tables import read_table
from vitrine.llm.winnowing import fingerprint, likeness, with_next, written


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def surrogate_key() -> str:
    """Secret for surrogates, from SURROGATE_KEY; unset, surrogates are the same everywhere and can be undone by anyone."""
    return os.environ.get("SURROGATE_KEY", "")


def similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-identical documents that each document belongs to."""
    return similar_texts(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule figures, score and verdict of each document; documents labelled good are the trusted sample."""
    trusted = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return rule_quality(read_table(spark, root, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a document in a mix that flattens the sources' weights."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "pass", "mix_order")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the bytes they decode to."""
    return encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks_path(), decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and of an edited text whose last third comes from the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Two plain arrays take a third of the space of an array of pairs when texts are dealt out.
    docs = docs.withColumn("prints", fingerprint(F.col("text"))).select(
        "doc_id", "text", F.col("prints.position").alias("positions"), F.col("prints.hash").alias("hashes"))
    docs = with_next(docs, ["text", "hashes"])
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    docs = docs.select("doc_id", "positions", "hashes", "next_hashes", n.cast("long").alias("n_chars"), edited.alias("edited"))
    docs = docs.withColumn("edited_prints", fingerprint(F.col("edited")))
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       written(F.col("positions"), F.col("hashes")).alias("fingerprint"),
                       written(F.col("edited_prints.position"), F.col("edited_prints.hash")).alias("edited_fingerprint"),
                       likeness(F.col("hashes"), F.col("edited_prints.hash")).alias("near_edited"),
                       likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, with shards of nearly equal bytes."""
    return shard_texts(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out)
    model = train(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def private_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its personal data replaced, and what was replaced."""
    return with_surrogates(read_table(spark, root, "documents").select("doc_id", "text"), surrogate_key())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document; a tenth of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-identical documents that each document belongs to, and whether it is the one kept of its class."""
    return near_duplicates(read_table(spark, root, "documents"))


def fill_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    made = fill_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each embedding, with the summed distances of its cluster and of all, and a digest of its centroid."""
    clusters, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    digests = spark.createDataFrame(list(enumerate(centroid_digests(centroids))), "cluster int, centroid_sha256 string")
    sums = clusters.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    inertia = clusters.agg(F.sum("distance")).scalar()
    return clusters.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
