import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postalytics.llm import embedding_dedup
from postalytics.llm.embedding_dedup import near_duplicate_vectors
from postalytics.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"
ODD = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] + [1.0] * 7, [math.inf] + [0.0] * 7, [1.0, 2.0]]


def made_up_vectors(n=260, width=8):
    """Random vectors with near copies, exact copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(n // 4, width))
    rows = np.concatenate((base, base + rng.normal(scale=0.12, size=base.shape), base[::2], base[::2] * 3, rng.normal(size=(n // 4, width))))
    rows = rows.astype(np.float32).tolist()
    return rows + ODD


def comparable(v):
    return bool(v) and None not in v and all(map(math.isfinite, v)) and any(v)


def cosine(a, b):
    return float(np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b))) if len(a) == len(b) else -2.0


@pytest.mark.parametrize("blocks", [(1024, 16384), (7, 60)])
def test_nearest_match_brute_force(spark, blocks):
    vectors = made_up_vectors()
    df = spark.createDataFrame([(i, v, 0, None, None) for i, v in enumerate(vectors)] + [(None, vectors[0], 0, None, None)], SCHEMA)
    out = nearest_neighbours(df, F.col("vec_id") % 5 == 0, 4, query_block=blocks[0], candidate_block=blocks[1]).collect()
    good = {i: np.array(v, float) for i, v in enumerate(vectors) if comparable(v)}
    queries = [i for i in good if i % 5 == 0]
    found = {q: sorted((r for r in out if r.query_id == q), key=lambda r: r.rank) for q in queries}
    assert len(out) == sum(len(found[q]) for q in queries)
    for q in queries:
        scores = {i: cosine(good[q], v) for i, v in good.items() if i != q and len(v) == len(good[q])}
        expected = sorted(scores.values(), reverse=True)[:4]
        assert [r.rank for r in found[q]] == list(range(1, len(expected) + 1))
        assert [r.score for r in found[q]] == pytest.approx(expected, abs=1e-12)
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in found[q])
        order = [(-r.score, r.vec_id) for r in found[q]]
        assert order == sorted(order)


@pytest.mark.parametrize("sizes", [(8000, 4096), (40, 16)])
def test_near_duplicates_match_brute_force(spark, sizes):
    vectors = made_up_vectors()
    rows = [(i, v, None if i % 17 == 0 else i % 2, None, None) for i, v in enumerate(vectors)] + [(None, vectors[1], 1, None, None)]
    out = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=sizes[0], block_rows=sizes[1]).collect()
    label = {r[0]: r[2] for r in rows}
    links = {
        i: {j for j, w in enumerate(vectors) if j != i and label[i] is not None and label[i] == label[j] and comparable(v) and comparable(w)
            and cosine(v, w) >= 0.93}
        for i, v in enumerate(vectors)
    }
    component = {}
    for i in range(len(vectors)):
        if i not in component:
            reached, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            component |= dict.fromkeys(reached, i)
    got = {r.vec_id: tuple(r)[1:] for r in out}
    assert len(out) == len(rows) and got.pop(None) == (0, None, True)
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i in range(len(vectors))}


def test_only_large_labels_are_divided_into_cells(spark, monkeypatch):
    """Vectors are repeated for every cell that they are shown to, so many small labels must not add cells."""
    divided = []
    centres = embedding_dedup._centres
    monkeypatch.setattr(embedding_dedup, "_centres", lambda rows, cells, sample: divided.append(cells) or centres(rows, cells, sample))
    vectors = np.random.default_rng(4).normal(size=(300, 8)).tolist()
    df = spark.createDataFrame([(i, v, i % 10, None, None) for i, v in enumerate(vectors)], SCHEMA)
    assert near_duplicate_vectors(df, cell_rows=100).count() == 300
    assert divided == []
    assert near_duplicate_vectors(df, cell_rows=20).count() == 300
    assert divided == [2]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, F.col("vec_id") % 5 == 0).count() == 0
    assert near_duplicate_vectors(empty).count() == 0
