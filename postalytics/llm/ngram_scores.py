"""Language-model scores of documents from n-gram counts of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import repeats
from postalytics.llm.word_dedup import word_values
from postalytics.runtime import materialize, temporary_tables

BACKOFF = 0.4
# An n-gram that makes up at least one in so many is frequent.  There are no more frequent words or pairs than
# that, so their keys and values take 128 MB at most.
FREQUENT_SHARE = 1 << 22
# Rows of the value table that one task of the last join holds at once.  More parts than that takes would
# scatter each document's n-grams and multiply its partial sums.
TABLE_ROWS = 1_000_000
# Stands before a document's first word: the hash of empty text, which is no word's.
START = int(np.array(xxhash.xxh64_intdigest(b""), np.uint64).view(np.int64))
# Keys of n-grams with a word that is not frequent are hashes with this bit set, which makes them negative.
HASHED = np.int64(-(1 << 63))
# Room for the number of a frequent word or START.  Short keys make small shuffles.
NUMBER_BITS = FREQUENT_SHARE.bit_length()
# Texts whose n-grams are held in memory at once, which takes some thirty times as much.
SLICE_BYTES = 2_000_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few texts at a time."""
    return (part for batch in batches for part in repeats.text_slices(batch, "text", SLICE_BYTES))


def _words_in_order(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every word of the batch, and the hash of the word before it."""
    texts = [word_values(text.as_py()).view(np.int64) for text in batch.column("text")]
    rows = np.repeat(np.arange(len(texts)), np.array([len(text) for text in texts], np.int64))
    words = np.concatenate([*texts, np.zeros(0, np.int64)])
    return rows, words, np.where(np.diff(rows, prepend=-1) > 0, START, np.roll(words, 1))


def _numbers(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's place in the ascending ``frequent``, counted from 1; 0 if it is not there."""
    distinct, which = np.unique(words, return_inverse=True)
    place = np.searchsorted(frequent, distinct, "right")
    return np.where(place > np.searchsorted(frequent, distinct), place, 0)[which]


def _runs(*sorted_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows begins, and its length."""
    size = len(sorted_columns[0])
    new = np.ones(size, bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in sorted_columns])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, size))


def _pair_keys(rows: np.ndarray, words: np.ndarray, before: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key for each word and the word before it, and the words' numbers.

    Two frequent words give their numbers side by side, others a hash.
    """
    number = _numbers(words, frequent)
    opening = _numbers(np.array([START]), frequent)
    number_before = np.where(np.diff(rows, prepend=-1) > 0, opening, np.roll(number, 1))
    bits = before.view(np.uint64)
    hashed = ((bits << np.uint64(21)) | (bits >> np.uint64(43))).view(np.int64) ^ words | HASHED
    return np.where((number > 0) & (number_before > 0), number_before << NUMBER_BITS | number, hashed), number


def _word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs; ``START`` occurs once in every document with words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, words, before = _words_in_order(batch)
            word, times = np.unique(np.concatenate((words, before[before == START])), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(word), "times": pa.array(times)})

    return documents.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("count"))


def _pair_counts(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """How often each word pair occurs; ``before`` and ``word`` are NULL where the key tells them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, words, before = _words_in_order(batch)
            keys, _ = _pair_keys(rows, words, before, frequent)
            order = np.argsort(keys)
            first, times = _runs(keys[order])
            one = order[first]
            told = keys[one] > 0
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(keys[one]), "before": pa.array(before[one], mask=told),
                "word": pa.array(words[one], mask=told), "times": pa.array(times),
            })

    counts = documents.select("text").mapInArrow(count, "key long, before long, word long, times long")
    # Batches are summed already and most pairs are rare: summing again before the shuffle would not pay.
    return counts.repartition("key").groupBy("key").agg(
        F.max("before").alias("before"), F.max("word").alias("word"), F.sum("times").alias("count")
    )


def _numbered_gains(pairs: DataFrame, logs: np.ndarray, offset: float) -> DataFrame:
    """What pairs of frequent words gain over backing off; ``logs`` are the words' logarithmic counts."""

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, count = (batch.column(name).to_numpy() for name in ("key", "count"))
            gain = np.log(count) - logs[(keys >> NUMBER_BITS) - 1] - logs[(keys & ((1 << NUMBER_BITS) - 1)) - 1] + offset
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "value": pa.array(gain), "count": batch.column("count")})

    return pairs.select("key", "count").mapInArrow(value, "key long, value double, count long")


def _document_ngrams(
    documents: DataFrame, frequent: np.ndarray, gains: np.ndarray, pairs: np.ndarray, pair_values: np.ndarray
) -> DataFrame:
    """Each document's distinct n-grams that are not frequent, as ``key`` with their number as ``weight``.

    Key 0 has what is known of the document already: its number of words
    ``n`` and, as ``weight``, the summed values of its frequent n-grams.
    ``frequent`` words and ``pairs`` are in ascending order.
    """
    fields = [T.StructField("key", T.LongType()), T.StructField("weight", T.DoubleType()), T.StructField("n", T.LongType())]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, words, before = _words_in_order(batch)
            keys, number = _pair_keys(rows, words, before, frequent)
            known = np.bincount(rows, np.append(0.0, gains)[number], len(batch))
            n = np.bincount(rows, minlength=len(batch))

            keys, of = np.append(keys, words[number == 0] | HASHED), np.append(rows, rows[number == 0])
            order = np.argsort(keys, kind="stable")
            first, times = _runs(keys[order], of[order])
            one = order[first]
            place = np.searchsorted(pairs, keys[one])
            is_known = np.searchsorted(pairs, keys[one], "right") > place
            known = known + np.bincount(of[one[is_known]], pair_values[place[is_known]] * times[is_known], len(batch))

            # In order of the documents, which keeps the shuffle small.
            weights = np.zeros(len(keys))
            weights[one[~is_known]] = times[~is_known]
            rest = np.flatnonzero(weights)
            yield repeats.take_rows(batch, ["doc", "body"], np.append(np.arange(len(batch)), of[rest]), {
                "key": np.append(np.zeros(len(batch), np.int64), keys[rest]),
                "weight": np.append(known, weights[rest]).astype(float),
                "n": np.append(n, np.zeros(len(rest), np.int64)),
            })

    return documents.mapInArrow(explode, T.StructType(repeats.key_fields(documents) + fields))


def ngram_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_count: int = 2) -> DataFrame:
    """Stupid-backoff log score of every document under the bigram counts of all documents.

    A word that follows another at least ``min_count`` times in the corpus
    scores the share of its followings; any other word scores ``BACKOFF``
    times its share of all words.  A document's first word follows its
    beginning, of which there are as many as documents with words.  A document's score is thus the backed-off
    value of each word plus what each known pair gains over it.  Both are
    values of single n-grams: one table holds them by 64-bit key, is joined
    to the documents' n-grams and the products are summed.  N-grams so
    frequent that their number is bounded get their value without that join.

    Returns ``id_col``, ``n_words``, ``log_score`` (natural logarithm, summed)
    and ``mean_log_score``.  Texts that are NULL or have no words score 0 with
    a NULL mean.  Every input row gives one row; repeated rows count as often
    as they occur.
    """
    spark = docs.sparkSession
    documents = repeats.keyed_documents(docs, id_col, text_col)
    with temporary_tables(spark) as tables:
        words = materialize(_word_counts(documents))
        total = words.where(F.col("word") != START).agg(F.sum("count")).first()[0] or 1
        is_frequent = F.col("count") * FREQUENT_SHARE >= total
        common = words.where(is_frequent).toPandas().sort_values("word")
        frequent, logs = common["word"].to_numpy(np.int64), np.log(common["count"].to_numpy(float))
        offset = float(np.log(total / BACKOFF))

        pairs = materialize(_pair_counts(documents, frequent).where(F.col("count") >= min_count))
        preceding = words.select(F.col("word").alias("before"), F.log("count").alias("log_before"))
        following = words.select("word", F.log("count").alias("log_word"))
        gain = F.log("count") - F.col("log_before") - F.col("log_word") + offset
        hashed = pairs.where("key < 0").join(preceding, "before").join(following, "word").select("key", gain.alias("value"), "count")
        rare = words.where(~is_frequent & (F.col("word") != START)).select(
            F.col("word").bitwiseOR(F.lit(int(HASHED))).alias("key"), (F.log("count") - offset).alias("value"), "count"
        )
        values = tables.keep(_numbered_gains(pairs.where("key > 0"), logs, offset).unionByName(hashed).unionByName(rare))
    known = values.where(is_frequent).select("key", "value").toPandas().sort_values("key")

    # Rows with equal id and text are one key; each of them brought the same n-grams.
    # Hashing the smaller table, in parts of limited size, spares sorting the documents' n-grams.
    one = spark.range(1).select(F.col("id").alias("key"), F.lit(1.0).alias("value"))
    parts = 1 + values.count() // TABLE_ROWS
    table = values.where(~is_frequent).select("key", "value").unionByName(one).repartition(parts, "key")
    ngrams = _document_ngrams(documents, frequent, logs - offset, known["key"].to_numpy(np.int64), known["value"].to_numpy(float))
    scores = ngrams.repartition(parts, "key").join(table.hint("shuffle_hash"), "key").groupBy("doc", "body").agg(
        F.sum("n").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("value"), F.count_if(F.col("key") == 0).alias("copies")
    )
    return scores.select(
        F.col("doc").alias(id_col), (F.col("n") / F.col("copies")).cast("long").alias("n_words"),
        (F.col("value") / F.col("copies")).alias("log_score"), F.explode(F.expr("sequence(1L, copies)")).alias("_copy"),
    ).drop("_copy").withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
