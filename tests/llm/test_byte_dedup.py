import random
from collections import Counter

import numpy as np
import pytest

from postalytics.llm.byte_dedup import remove_repeated_bytes
from postalytics.llm.suffix_array import permuted_common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, spans string, doc string"


def by_definition(texts, window):
    """(bytes, removed, runs, kept) per text, from counts of every window."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = True
        runs = int(np.sum(gone[1:] < gone[:-1]))
        out.append((len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts(seed):
    """Random texts over few letters with shared passages, copies and odd rows."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abé \x00") for _ in range(n))
    shared = [word(40) for _ in range(5)]
    texts = [word(rng.randrange(90)) + rng.choice(shared)[rng.randrange(20) :] + word(rng.randrange(60)) for _ in range(120)]
    return texts + texts[:9] + [None, "", "a", "a" * 300, "ab" * 99, shared[0] * 5]


def test_suffix_array_and_prefixes_match_sorting():
    rng = np.random.default_rng(5)
    for _ in range(400):
        size = int(rng.integers(1, 5))
        text = np.tile(rng.integers(0, size, rng.integers(1, 40)), rng.integers(1, 4)).astype(np.uint16)
        plain = text.tolist()
        expected = sorted(range(len(plain)), key=lambda i: plain[i:])
        order = suffix_array(text, size)
        assert order.tolist() == expected
        shared = permuted_common_prefixes(text, order)
        for a, b in zip(expected, expected[1:]):
            common = 0
            while max(a, b) + common < len(plain) and plain[a + common] == plain[b + common]:
                common += 1
            assert shared[b] == common


@pytest.mark.parametrize("group_symbols", [1_500_000, 40])
def test_removes_exactly_the_repeated_bytes(spark, group_symbols):
    texts = made_up_texts(3)
    rows = [(i if i != 7 else None, t, "x", None) for i, t in enumerate(texts)] + [(3, texts[3], None, None)]
    texts = texts + [texts[3]]
    out = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=12, group_symbols=group_symbols).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out)
    expected = sorted((-1 if r[0] is None else r[0], *e) for r, e in zip(rows, by_definition(texts, 12)))
    assert got == expected


def test_empty_table(spark):
    out = remove_repeated_bytes(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert out.count() == 0
