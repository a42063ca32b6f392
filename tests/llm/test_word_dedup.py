import random

import pytest

from postalytics.llm.word_dedup import remove_repeated_words

SCHEMA = "doc_id long, text string, n_words string, spans string, doc string"


def by_definition(rows, window):
    """Kept words per row; a window goes if a smaller id (NULL is largest) has it anywhere."""
    rank = lambda i: (i is None, i or 0)
    first = {}
    words = [(t or "").split() for _, t in rows]
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, rank(i)), rank(i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < rank(i):
                gone.update(range(k, k + window))
        out.append([x for k, x in enumerate(w) if k not in gone])
    return words, out


@pytest.mark.parametrize("group_symbols", [1_500_000, 20])
def test_keeps_only_the_first_copy_of_long_sequences(spark, group_symbols):
    rng = random.Random(1)
    say = lambda n: "".join(rng.choice(["un", "deux", "é", "x"]) + rng.choice([" ", "\n", "  "]) for _ in range(n))
    shared = [say(30) for _ in range(4)]
    rows = [(i, say(rng.randrange(25)) + rng.choice(shared) + say(rng.randrange(25))) for i in range(90)]
    rows += [(200 + i, t) for i, t in rows[:8]] + [(None, rows[5][1]), (300, None), (301, ""), (302, "un " * 200), (303, "un " * 90)]
    rows += [(4, rows[4][1]), (1, shared[2] * 4)]
    df = spark.createDataFrame([(i, t, "clash", None, None) for i, t in rows], SCHEMA)
    out = remove_repeated_words(df, window=10, group_symbols=group_symbols).collect()
    key = lambda i: -1 if i is None else i
    got = sorted((key(r.doc_id), r.n_words, r.n_removed, (r.text or "").split()) for r in out)
    words, kept = by_definition(rows, 10)
    assert got == sorted((key(i), len(w), len(w) - len(k), k) for (i, _), w, k in zip(rows, words, kept))
    untouched = {(r.doc_id, r.text) for r in out if r.n_removed == 0}
    assert untouched <= set(rows)


def test_empty_table(spark):
    out = remove_repeated_words(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["doc_id", "text", "spans", "doc", "n_words", "n_removed"]
    assert out.count() == 0
