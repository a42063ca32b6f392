import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postalytics.llm import packing, routing
from postalytics.llm.bpe import encode_documents, with_decoded
from postalytics.llm.packing import pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, start string"
ODD = [
    None, "", " ", "a", "aaaa aaaaa", "hahahaha" * 60, "ééé  ééé\n\n", "\x00\x01", "\U0001f600 \U0001f600\U0001f600", "it's WE'LL we'll",
    "<|endoftext|>", "x<|endoftext|> y  <|endoftext|><|endoftext|>z ", "<|endoftext", "١٢٣ Ⅷ½ 12345",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["the", "wherever", "Été", "thonshea", "x1", "42", "can't", "\n", "  "]
    return ODD + [" ".join(rng.choice(words) + rng.choice(["", "ing", "s!"]) for _ in range(rng.randrange(400))) for _ in range(60)]


def expected_ids(texts):
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in encoded]


def test_encoding_matches_and_decoding_restores(spark, texts):
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, "a", "x", "y")], SCHEMA)
    out = {r.doc_id: r for r in with_decoded(encode_documents(df, VOCABULARY), VOCABULARY).collect()}
    assert [list(out[i].ids) for i in range(len(texts))] == expected_ids(texts)
    assert [out[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    assert out[None].decoded == "a"
    broken = spark.createDataFrame([([172],), (None,)], "ids array<int>")
    assert [r.decoded for r in with_decoded(broken, VOCABULARY).collect()] == ["�", None]


def test_encoding_is_shared_among_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join such small parts again
    spark.conf.set(setting, "false")
    try:
        in_one_piece = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")).coalesce(1)
        tasks = encode_documents(in_one_piece, VOCABULARY).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert sum(r["count"] for r in tasks) == 400
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 200


@pytest.mark.parametrize("shard_tokens", [3_000_000, 700])
def test_packing_holds_every_token_once(spark, texts, shard_tokens):
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    pieces = pack_documents(df, VOCABULARY, window=256, shard_tokens=shard_tokens).collect()
    own, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        own.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, ids in enumerate(expected_ids(texts)):
        joined = []
        for start, part, total in sorted(own[i]):
            assert start == len(joined) and total == len(ids) + 1
            joined += part
        assert joined == ids + [1]
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 256 and filled.bit_count() == 1


def test_similar_documents_share_sequences(spark):
    topics = ["wherever rivers flood", "planets orbit stars", "bakers knead dough"]
    rows = [(i, (topics[i % 3] + " and ") * 12) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = pack_documents(df, VOCABULARY, window=256).select("sequence_id", (F.col("doc_id") % 3).alias("topic"))
    mixed = pieces.groupBy("sequence_id").agg(F.countDistinct("topic").alias("topics")).where("topics > 1").count()
    assert mixed <= 3


def test_neighbours_meet_across_partitions(spark):
    topics = ["wherever rivers flood", "planets orbit stars", "bakers knead dough", "judges weigh claims"]
    rows = [(i, (topics[i // 15] + " and ") * 12) for i in range(60)]
    # Fifteen partitions with one document of each topic: no neighbour lies in a document's own partition.
    df = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(15, F.col("doc_id") % 15)
    pieces = pack_documents(df, VOCABULARY, window=256).select("sequence_id", F.expr("doc_id div 15").alias("topic"))
    mixed = pieces.groupBy("sequence_id").agg(F.countDistinct("topic").alias("topics")).where("topics > 1").count()
    assert mixed <= 4


def bm25(documents, terms):
    """Scores of all pairs of documents by all terms, straight from the formula."""
    times = np.array([np.bincount(d, minlength=terms) for d in documents])
    held, lengths = (times > 0).sum(0), np.array([len(d) + 1 for d in documents])
    norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    rarity = np.log(1 + (len(documents) - held + 0.5) / (held + 0.5))
    scores = (times > 0) @ (rarity * times * 2.2 / (times + norm[:, None])).T
    np.fill_diagonal(scores, 0)
    return held, lengths.mean(), scores


def test_neighbours_match_direct_scores(monkeypatch):
    monkeypatch.setattr(packing, "COMMON_TERMS", 20)
    rng = np.random.default_rng(4)
    # Every document has far more than a dozen terms, most of them common.
    documents = [np.minimum(rng.geometric(0.03, rng.integers(1, 120)), 199) for _ in range(600)]
    held, mean_length, scores = bm25(documents, 200)
    found, places = packing.Ranking(held, len(documents), mean_length).neighbours(documents)
    for own, best, at in zip(scores, found, places):
        assert best.tolist() == pytest.approx(np.sort(own)[::-1][:8].tolist(), rel=1e-4)
        assert own[at].tolist() == pytest.approx(best.tolist(), rel=1e-4)


def test_shards_hold_the_nearest_documents():
    """Of each document's five best matches by BM25 over the whole corpus, nine in ten lie in its own topic."""
    rng = np.random.default_rng(8)
    shared = rng.integers(0, 300, 4000)
    documents = [np.concatenate((rng.choice(shared, 60), 300 + i % 12 * 100 + rng.integers(0, 100, 60))) for i in range(900)]
    _, _, scores = bm25(documents, 1500)
    router = routing.fit_router([np.unique(d, return_counts=True) for d in documents[::5]], 1500, 12)
    topics = np.array([router.place(d)[0] for d in documents])
    best = np.argsort(-scores, axis=1)[:, :5]
    assert (topics[best] == topics[:, None]).mean() >= 0.9
    assert np.bincount(topics).max() < 450


def test_near_copies_share_their_wording():
    rng = np.random.default_rng(9)
    router = routing.fit_router([], 50_000, 1)
    same = 0
    for _ in range(200):
        text = rng.integers(0, 50_000, 300)
        changed = text.copy()
        changed[rng.integers(0, 300, 5)] = 7
        same += router.place(text)[1] == router.place(changed)[1]
    assert same >= 170
    assert len({router.place(np.array(x, np.int64)) for x in ([], [5], [5, 6], [6, 5])}) == 4


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_documents(empty, VOCABULARY).count() == 0
    assert pack_documents(empty, VOCABULARY).count() == 0
