"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, in the columns of ``docs``; the last one returns the pieces of the
packed sequences.  Results are stored between stages, so a lost executor
costs no more than the running stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics.llm import packing, quality, queries, simhash, word_dedup
from postalytics.runtime import materialize
from postalytics.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    scored = quality.with_quality(docs, queries.quality_model(spark, docs, data_dir), score_col="_quality")
    return scored.where(F.col("_quality") >= queries.QUALITY_THRESHOLD).select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; ``n_chars`` follows the text."""
    cut = word_dedup.remove_repeated_words(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, similar documents together."""
    return packing.pack_documents(docs, queries.vocabulary_path())


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", different_documents),
    ("substring dedup", without_repeated_passages),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
