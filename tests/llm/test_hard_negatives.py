"""Hard negatives against a search of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postalytics.llm.hard_negatives import hard_negatives, walk_list

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string"


def expected(rows):
    """Every anchor's negatives from plain whole-number inner products."""
    known = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, a, label in known:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in known if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(found[:3], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    made = [(i, (centres[i % 4] + rng.normal(size=6) * 0.8).tolist(), int(rng.integers(3)), "x") for i in range(160)]
    made += [(200 + i, made[0][1], i % 2, "copy") for i in range(40)]  # equal vectors under two labels
    made += [(300, None, 1, ""), (305, [0.0] * 6, 1, ""), (310, [1.0, None] + [0.0] * 4, 1, ""), (315, [float("nan")] * 6, 0, "")]
    made += [(320, [1.0] * 6, None, ""), (325, [], 1, ""), (330, [1.0, 2.0], 1, ""), (331, [1.0, 1.9], 1, ""), (332, [1.0, 1.5], 0, ""), (None, [1.0] * 6, 1, "")]
    return made


@pytest.mark.parametrize("blocks", [{}, {"anchor_block": 8, "candidate_block": 30}])
def test_all_pairs_agree(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr("postalytics.llm.hard_negatives.CLUSTER_ANCHORS", 8)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **blocks)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_one_width_uses_several_lists(spark, rows, monkeypatch):
    monkeypatch.setattr("postalytics.llm.hard_negatives.CLUSTER_ANCHORS", 4)
    plain = [r for r in rows if r[1] and len(r[1]) == 6]
    found = hard_negatives(spark.createDataFrame(plain, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == expected(plain)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_a_list_is_walked_far_enough(seed):
    rng = np.random.default_rng(seed)
    candidates = np.floor(rng.normal(size=(5000, 8)) * 40)
    anchors = np.floor(rng.normal(size=(20, 8)) * 10 + 20)
    scores = (anchors @ candidates.T).astype(int)
    low = np.sort(scores, axis=1)[:, [-9, -2500, -2]] - [0, 0, 5]
    high = np.stack((scores.max(axis=1), low[:, 1] + 3, scores.max(axis=1) - 1), axis=1)
    fits = lambda rows, columns: (rows[:, None] + columns) % 3 != 0
    found = walk_list(anchors, low, high, fits, candidates, 4)
    for a in range(20):
        for i in range(3):
            able = [c for c in range(5000) if (a + c) % 3 and low[a, i] <= scores[a, c] <= high[a, i]]
            best = sorted(able, key=lambda c: (-scores[a, c], c))[:4]
            assert found[a, i].tolist() == best + [-1] * (4 - len(best))
