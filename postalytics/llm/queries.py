"""Corpus queries ``(spark, data_dir) -> DataFrame`` over document, page and embedding tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics.llm import bpe, byte_dedup, embedding_dedup, licenses, nearest, ngram_scores, packing, quality, simhash, url_filter, word_dedup
from postalytics.sources.tables import read_table

# Texts scoring at least this are taken as good.
QUALITY_THRESHOLD = 0.3

COMMON_NOTICES = ["mit license", "apache license", "general public license"]

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id; no model learns from these."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """The compression classifier, learnt from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality_model(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and the decision taken from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated 400-byte string leaves of each document."""
    cut = byte_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    decoded = bpe.with_decoded(encoded, vocabulary_path())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under the corpus's own bigram counts."""
    return ngram_scores.ngram_scores(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 50-word sequences of earlier documents leaves of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = word_dedup.remove_repeated_words(docs)
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_replace(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), r"^ | \z", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by the most specific rule for its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups among embeddings of one label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, those of the three commonest notices apart, and how much they restrict reuse."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda notice: notice["phrase"].isin(*COMMON_NOTICES))
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return scanned.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        listed(F.col("base.license")).alias("base_labels"), listed(F.col("licenses")).alias("labels"), F.col("restriction").alias("score"),
    )
