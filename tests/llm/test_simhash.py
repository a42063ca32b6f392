import random
import re

import xxhash

from postalytics.llm.simhash import fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, bits string, component_id string"


def by_definition(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, max_bits):
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(values))]


def test_links_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(8):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "bits long")
    for max_bits in (0, 1, 2, 3, 4, 5):
        got = {frozenset(map(lambda x: x & (1 << 64) - 1, r)) for r in fingerprint_links(prints, max_bits).collect()}
        assert got == {frozenset((a, b)) for a in values for b in values if 0 < (a ^ b).bit_count() <= max_bits}


def test_components_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice(["Ab", "cÉ", "d", "eF", "g"]) for _ in range(200)) for _ in range(25)]
    texts = base + [t.replace(" d ", "\n d  ", 3) for t in base[:9]] + [t + " tail" for t in base] + [None, "", " \n", "One", "one TWO", "ÀB"]
    out = near_duplicates(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    prints = [by_definition(t) for t in texts]
    assert sorted(map(tuple, out)) == [(i, f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots(prints, 3)))]
    assert fingerprint(b"", 3) == 0


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d", None, None), (5, "a b c d", None, None), (5, "a b c d", None, None), (None, "lone text", None, None)]
    out = sorted(((r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert out == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
