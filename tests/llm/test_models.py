import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postalytics.llm import ngram_scores as ngram_module
from postalytics.llm.ngram_scores import ngram_scores
from postalytics.llm.quality import fit_quality_model, with_quality

SCHEMA = "doc_id long, text string, score string, value string"


def test_quality_learns_from_labels_and_judges_unseen_texts(spark):
    rng = random.Random(3)
    good = ["the river", "runs past", "our old", "mill and", "into town"]
    bad = ["BUY!!", "$$$", "| cheap |", "CLICK", "%%%now"]
    text = lambda words: " ".join(rng.choice(words) for _ in range(rng.randrange(20, 400)))
    rows = [(i, text(good if i % 4 else bad), "clash", None) for i in range(400)] + [(900, None, None, None), (901, "", None, None), (None, "a", "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (3, None), (900, 1)], "doc_id long, quality int")
    scored = with_quality(docs, fit_quality_model(docs, labels)).collect()
    assert len(scored) == len(rows) and set(scored[0].asDict()) == {"doc_id", "text", "score", "value"}
    score = {r.doc_id: r.score for r in scored}
    assert all(0 <= s <= 1 for s in score.values())
    unseen = range(200, 400)
    assert sum((score[i] >= 0.3) == (i % 4 > 0) for i in unseen) >= 0.97 * len(unseen)
    assert score[900] == score[901] == pytest.approx(0.75, abs=0.02)


def test_quality_without_enough_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in with_quality(docs, fit_quality_model(docs, none)).collect()] == [0.5]
    assert with_quality(docs.limit(0), fit_quality_model(docs.limit(0), none)).count() == 0


def test_quality_hears_long_texts_out(spark):
    """Texts that differ only after a long common beginning are still told apart."""
    rng = random.Random(4)
    text = lambda words: "common words open both " * 2000 + " ".join(rng.choice(words) for _ in range(9000))
    rows = [(i, text(["river", "mill", "town"] if i % 2 else ["$$$", "CLICK", "%%"]), None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scored = with_quality(docs, fit_quality_model(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_a_sure_first_word_scores_one(spark):
    docs = spark.createDataFrame([(1, "the"), (2, "the"), (3, " ")], "doc_id long, text string")
    assert {r.doc_id: r.log_score for r in ngram_scores(docs).collect()} == {1: pytest.approx(0), 2: pytest.approx(0), 3: 0}


@pytest.mark.parametrize("share", [0, ngram_module.FREQUENT_SHARE])
def test_scores_match_direct_counts(spark, monkeypatch, share):
    monkeypatch.setattr(ngram_module, "FREQUENT_SHARE", share)
    rng = random.Random(8)
    texts = [" ".join(rng.choice("a b c d éé f g hh".split()) for _ in range(rng.randrange(30))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (5, "rare words only"), (None, "a b"), (200, None), (201, " \n")]
    words = [(t or "").split() for _, t in rows]
    single = Counter(w for ws in words for w in ws)
    double = Counter(p for ws in words for p in zip([None, *ws], ws))
    total, beginnings = sum(single.values()), sum(map(bool, words))

    def score(ws):
        out = 0.0
        for u, w in zip([None, *ws], ws):
            seen = double[u, w]
            out += math.log(seen / (beginnings if u is None else single[u]) if seen >= 2 else 0.4 * single[w] / total)
        return out

    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = sorted((str(r.doc_id), r.n_words, round(r.log_score, 6)) for r in ngram_scores(df).collect())
    assert got == sorted((str(i), len(ws), round(score(ws), 6)) for (i, _), ws in zip(rows, words))
    assert ngram_scores(df.limit(0)).count() == 0
    assert ngram_scores(df.where("doc_id = 201")).select(F.col("mean_log_score")).first()[0] is None


def test_ngrams_of_a_large_batch_take_little_memory():
    """Pairs are formed for a few texts at a time, however many texts come in one batch."""
    words = np.random.default_rng(3).integers(0, 5000, (400, 4000)).astype(str)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(text).encode() for text in words]})
    pairs = 0
    tracemalloc.start()
    for part in ngram_module._slices(iter([batch])):
        keys, _ = ngram_module._pair_keys(*ngram_module._words_in_order(part), np.zeros(0, np.int64))
        pairs += len(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == words.size
    assert peak < 60_000_000
