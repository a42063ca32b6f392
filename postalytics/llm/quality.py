"""Text quality from compression: which of two dictionaries fits a text better."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The classifier is fitted on at most this many texts of each label.
SAMPLE_TEXTS = 4_000
# A dictionary takes at most this much of one text, in pieces spread over all of it.
TEXT_BYTES = 20_480
DICTIONARY_BYTES = 500_000
PIECE_BYTES = 1_024
LEVEL = 3


def _pieces(text: bytes) -> list[bytes]:
    """Short pieces, compressed one by one so that long texts cannot serve as their own dictionary."""
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary; too few texts to train one serve as dictionary content themselves."""
    pieces = [p for text in texts for p in _pieces(text)]
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    prior: float
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How much smaller each text gets with the good dictionary, relative to both sizes; NaN if empty."""
        compressors = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        out = np.full(len(texts), np.nan)
        for i, text in enumerate(texts):
            if text:
                pieces = _pieces(text)
                good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
                out[i] = (bad - good) / (bad + good)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality; an empty text gives no evidence and gets the overall share."""
        odds = self.slope * self.differences(texts) + self.offset
        return np.where(np.isnan(odds), self.prior, 1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def _calibrated(model: QualityModel, differences: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the logistic curve by Newton steps, weighting the labels to their overall shares."""
    known = ~np.isnan(differences)
    x, y = differences[known], labels[known].astype(float)
    if y.min(initial=1) == y.max(initial=0):
        return QualityModel(model.good, model.bad, model.prior, 0.0, float(np.log(model.prior / (1 - model.prior))))
    centre, scale = x.mean(), x.std() or 1.0
    design = np.column_stack(((x - centre) / scale, np.ones(len(x))))
    weight = np.where(y == 1, model.prior / y.mean(), (1 - model.prior) / (1 - y.mean()))
    fit = np.zeros(2)
    ridge = np.diag([1e-2, 1e-6]) * len(x) / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -50, 50)))
        slope = design.T @ (weight * (y - p)) - ridge @ fit
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(curve, slope)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(model.good, model.bad, model.prior, float(fit[0] / scale), float(fit[1] - fit[0] * centre / scale))


def _excerpt(text: Column, size: int) -> Column:
    """The whole text if it is short enough, else pieces from its beginning to its end."""
    count = max(2, size // PIECE_BYTES)
    start = lambda i: (i * (F.length(text) - PIECE_BYTES) / (count - 1)).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.substring(text, start(i), F.lit(PIECE_BYTES)))
    return F.when(F.length(text) <= size, text).otherwise(F.aggregate(pieces, F.lit(b""), lambda joined, piece: F.concat(joined, piece)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_texts: int = SAMPLE_TEXTS, text_bytes: int = TEXT_BYTES,
) -> QualityModel:
    """Learn from the documents that ``labels`` marks as good (1) or bad (0).

    At most ``sample_texts`` documents of each label are used, chosen by a
    hash of their id: two thirds build the dictionaries, from at most
    ``text_bytes`` of each spread over its whole length; the rest are scored as
    whole texts for the calibration.  Rows with a NULL id, label or text teach
    nothing.  With fewer than two texts of either label for the dictionaries
    every score is the overall share.
    """
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    marked = marked.where("_id is not null and _label in (0, 1)")
    good, bad = marked.agg(F.count_if(F.col("_label") == 1), F.count_if(F.col("_label") == 0)).first()
    prior = (good + 1) / (good + bad + 2)
    third = F.ntile(3).over(Window.partitionBy("_label").orderBy(F.xxhash64("_id"), "_id"))
    chosen = [marked.where(F.col("_label") == v).orderBy(F.xxhash64("_id"), "_id").limit(sample_texts) for v in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("_held", third == 3))
    rows = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("binary").alias("_text")).join(
        sample, F.col("_key") == F.col("_id")
    ).where("length(_text) > 0")
    shown = rows.where("not _held").select("_label", _excerpt(F.col("_text"), text_bytes), F.xxhash64("_id"))
    texts = sorted((r[2], r[0], bytes(r[1])) for r in shown.limit(2 * sample_texts).collect())
    by_label = [[t for _, label, t in texts if label == v] for v in (0, 1)]
    if min(map(len, by_label)) < 2:
        return QualityModel(b"", b"", prior, 0.0, float(np.log(prior / (1 - prior))))
    model = QualityModel(_dictionary(by_label[1]), _dictionary(by_label[0]), prior)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differences = model.differences(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_pydict({"label": batch.column("_label"), "difference": differences})

    held = rows.where("_held").select("_label", "_text").mapInArrow(compare, "label int, difference double").toPandas()
    held = held.sort_values(["label", "difference"])
    return _calibrated(model, held["difference"].to_numpy(float), held["label"].to_numpy(int))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Every input row with ``score_col``, the probability (0 to 1) that its whole text is good.

    NULL and empty texts get the overall share of good labels.  An existing
    column of that name is replaced; the others are kept.
    """
    columns = [c for c in docs.columns if c != score_col]
    schema = T.StructType([docs.schema[c] for c in columns] + [T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary()).to_pylist()
            scores = pa.array(model.scores([text or b"" for text in texts]))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {score_col: scores})

    return docs.select(*columns).mapInArrow(score, schema)
