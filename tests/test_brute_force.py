"""Operators checked against plain-Python brute force on small inputs built here."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions.text import normalize_name_value
from postalytics.operators import changes, graph, quantiles
from postalytics.plans import departments, geography, quality
from postalytics.streaming import jobs as J
from postalytics.runtime import work_path

RAW = "code_commune_insee string, nom_de_la_commune string, code_postal string, ligne_5 string, libelle_d_acheminement string, coordonnees_gps string"


def lower_median(values, q=0.5):
    vals = sorted(values)
    if not vals:
        return None
    k = math.ceil(q * len(vals) - 1e-12)
    return vals[max(k, 1) - 1]


@pytest.mark.parametrize("exact_limit,buckets", [(50_000, 1024), (3, 4), (1, 2)])
def test_group_quantile_narrowing_rounds(spark, exact_limit, buckets):
    rng = random.Random(5)
    rows = []
    for g in ["a", "b", None, "d"]:
        n = rng.randint(1, 60)
        for _ in range(n):
            v = rng.choice([0.0, 0.0, 1.5, rng.uniform(-5, 5), rng.uniform(0, 1e-9), None])
            rows.append((g, v))
    rows += [("e", None), ("f", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.1, 0.9, 1.0):
        out = quantiles.group_quantile(df, ["g"], "v", q, exact_limit=exact_limit, buckets=buckets)
        got = {r["g"]: r["quantile"] for r in out.collect()}
        groups = {g for g, _ in rows}
        assert set(got) == groups
        for g in groups:
            vals = [v for gg, v in rows if gg == g and v is not None]
            assert got[g] == lower_median(vals, q), (g, q)


def test_components_union_find(spark):
    rows = [
        ("A", "10000"), ("B", "10000"), ("B", " 20000"), ("C", "20000 "), ("D", "30000"),
        ("E", None), (None, "30000"), ("F", "40000"), ("G", "40000"), ("A", "50000"), ("H", "60000"),
    ]
    df = spark.createDataFrame([(c, "n", p, None, None, None) for c, p in rows], RAW)
    got = {r[S.CODE_INSEE]: (r["component"], r["component_size"]) for r in graph.components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_code = {}
    for c, p in rows:
        if c is None:
            continue
        find(c)
        if p is not None:
            by_code.setdefault(p.strip(), []).append(c)
    for members in by_code.values():
        for a, b in itertools.pairwise(members):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    expected = {c: (min(m), len(m)) for m in comps.values() for c in m}
    assert got == expected


def test_approx_distinct_within_bounds(spark, mid_dir):
    exact = {r[0]: r["nb_communes"] for r in quality.distinct_communes_per_department(spark, mid_dir).collect()}
    approx = {r[0]: r["nb_communes_approx"] for r in quality.approx_distinct_communes(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.15 * v


def test_frequent_names_bounds(spark, mid_dir):
    rows = departments._localities(spark, mid_dir).select(S.NAME).collect()
    n = len(rows)
    counts = {}
    for (name,) in rows:
        if name is not None:
            key = normalize_name_value(name)
            counts[key] = counts.get(key, 0) + 1
    got = {r["name"]: r["approx_count"] for r in geography.approx_top_commune_names(spark, mid_dir).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
    for name, c in got.items():
        assert counts[name] >= 0.009 * n and counts[name] <= c <= counts[name] + 0.001 * n


def test_approximate_quantiles_rank_bounds(spark, mid_dir):
    rows = departments.prefecture_distance(spark, mid_dir).select(S.DEPARTMENT, S.DISTANCE).collect()
    by_dept = {}
    for d, v in rows:
        if v is not None:
            by_dept.setdefault(d, []).append(v)
    med = {r[0]: r["dist_mean"] for r in departments.distance_stats(spark, mid_dir).collect()}
    for d, vals in by_dept.items():
        vals.sort()
        n = len(vals)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med[d]]
        assert any(abs(r - target) <= n / 10000 for r in ranks) or med[d] == vals[target - 1]
    deciles = departments.approx_distance_quantiles(spark, mid_dir).collect()
    for d, q, v in deciles:
        vals = by_dept[d]
        n = len(vals)
        target = math.ceil(q * n - 1e-12)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 1000)


def test_name_variants_brute_force(spark, mid_dir):
    rows = departments._localities(spark, mid_dir).select(S.CODE_INSEE, S.NAME).collect()
    names = {}
    for code, name in rows:
        if code is not None and name is not None:
            names.setdefault(code, set()).add(name)
    expected = {
        c: (len(v), len({normalize_name_value(x) for x in v}), min(normalize_name_value(x) for x in v))
        for c, v in names.items() if len(v) >= 2
    }
    got = {r[0]: (r[1], r[2], r[3]) for r in quality.commune_name_variants(spark, mid_dir).collect()}
    assert got == expected
    assert normalize_name_value("Ste  Belle") == normalize_name_value("STE-BÉLLE") == "STE BELLE"


def test_change_store_any_batch_split_and_replay(spark, mid_dir):
    base = departments._localities(spark, mid_dir)
    feed = spark.read.parquet(f"{mid_dir}/locality_changes.parquet")
    expected = sorted(map(tuple, changes.apply_changes(base, feed).collect()), key=repr)
    store = work_path(spark, "test-store")
    J.initialize_store(base, store)
    J.initialize_store(base, store)
    deliveries = [r[0] for r in feed.select("delivery_id").distinct().collect()]
    random.Random(3).shuffle(deliveries)
    for chunk in (deliveries[:20], deliveries[20:40], deliveries[:20], deliveries[40:]):
        J.merge_changes(spark, feed.where(F.col("delivery_id").isin(chunk)), store)
    got = sorted(map(tuple, J.read_store(spark, store).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_validity_history_across_partitions(spark, partitions):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5)
    rows = []
    cid = 0
    for key in [("A", "1", None), ("A", "1", "x"), (None, None, None), ("B", "2", None)]:
        for i in range(25 if key[0] == "A" else 4):
            cid += 1
            kind = "remove" if (key[0] == "B" and i == 3) else " Update"
            rows.append((cid, 1, t0, t0 + dt.timedelta(hours=i % 7), kind, key[0], "n", key[1], key[2], None, None))
    rows.append(rows[3])  # an exact replay
    schema = "change_id long, delivery_id long, delivered_at timestamp, changed_at timestamp, change_type string, " + RAW
    feed = spark.createDataFrame(rows, schema)
    got = {r["change_id"]: (r["valid_to"], r["is_current"]) for r in changes.validity_history(feed, partitions).collect()}
    by_key = {}
    for r in {r[0]: r for r in rows}.values():
        by_key.setdefault((r[5], r[7], r[8]), []).append(r)
    for members in by_key.values():
        members.sort(key=lambda r: (r[3], r[0]))
        for a, b in zip(members, members[1:] + [None]):
            assert got[a[0]][0] == (b[3] if b else None)
            assert got[a[0]][1] == (b is None and a[4].strip().lower() != "remove")


def test_routing_label_mismatch_brute_force(spark, mid_dir):
    import re

    from postalytics.functions.postal import department_of_value

    rows = departments._localities(spark, mid_dir).select(S.NAME, S.ROUTING_LABEL, S.CODE_POSTAL).collect()
    want = {}
    for name, label, code in rows:
        d = department_of_value(code)
        n, c, m = want.get(d, (0, 0, 0))
        both = name is not None and label is not None
        mismatch = False
        if both:
            lab = re.sub(r"(^| )CEDEX( [0-9]+)?$", "", normalize_name_value(label)).strip(" ")
            mismatch = normalize_name_value(name) != lab
        want[d] = (n + 1, c + both, m + mismatch)
    got = {r[0]: (r[1], r[2], r[3]) for r in quality.routing_label_mismatch(spark, mid_dir).collect()}
    assert got == want


def test_suspect_postal_codes_follow_their_rule(spark, small_dir):
    out = geography.suspect_postal_codes(spark, small_dir).collect()
    for r in out:
        assert r["likely_departement"] != r[S.DEPARTMENT]
        assert r["offset"] > max(3.0 * r["spread"], 0.5)


def test_preview_rows_is_a_sub_multiset(spark, odd_dir):
    from collections import Counter

    sample = Counter(map(tuple, departments.preview_rows(spark, odd_dir).collect()))
    table = Counter(map(tuple, departments._localities(spark, odd_dir).collect()))
    assert sum(sample.values()) == 5
    assert all(table[k] >= v for k, v in sample.items())


def test_components_on_a_long_chain(spark):
    # Made-up chain: municipality i shares a postal code with i + 1, so the diameter is large.
    n = 300
    rows = []
    for i in range(n):
        rows.append((f"M{i:04d}", "n", f"{10000 + i}", None, None, None))
        rows.append((f"M{i:04d}", "n", f"{10000 + i + 1}", None, None, None))
    rows.append(("Z0001", "n", "99999", None, None, None))
    out = {r[0]: (r[1], r[2]) for r in graph.components(spark.createDataFrame(rows, RAW)).collect()}
    assert all(out[f"M{i:04d}"] == ("M0000", n) for i in range(n))
    assert out["Z0001"] == ("Z0001", 1)
