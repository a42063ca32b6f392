"""Spelling variants against a comparison of all pairs of words."""

import random

from postalytics.llm.spelling import letter_runs, spelling_variants


def edits(word, letters):
    """Every text one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(occurrences):
    counts = {}
    for word in occurrences:
        if word is not None and len(word) >= 7:
            counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if n >= 2}
    letters = {c for w in counts for c in w}
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_all_pairs_agree(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abeé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    words = [None, "", "short", "one_off_word"]
    for i, word in enumerate(base):
        words += [word] * (2, 25, 300)[i % 3]
        for _ in range(8):
            words += [rng.choice(sorted(edits(word, "abeé")))] * rng.choice((1, 2, 20))
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {tuple(r) for r in found.collect()} == expected(words)


def test_forms_are_followed_to_the_last(spark):
    # A made-up chain: each word is one letter from the next, which is ten times as frequent.
    words = ["abcdefgh"] * 2 + ["abcdefgx"] * 20 + ["abcdefyx"] * 200 + ["abcdezyx"] * 2000
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found["abcdefgh"] == ("abcdefgx", "abcdezyx")
    assert found["abcdezyx"] == (None, "abcdezyx")


def test_letter_runs(spark):
    rows = [(1, "Éclair-Machine machines2 petit"), (2, None), (3, ""), (1, "MACHINE " * 2)]
    found = letter_runs(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    assert sorted(map(tuple, found)) == [(1, "machine"), (1, "machine"), (1, "machine"), (1, "machines"), (1, "Éclair")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
