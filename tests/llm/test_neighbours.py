"""Nearest vectors against brute force."""

import numpy as np

from demandcast.llm.neighbours import nearest


def brute(rows, k):
    ok = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in ok:
        if q % 20 == 0:
            scored = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 9), i) for i, b in ok if i != q]
            out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def check(spark, rows, recall):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want = brute(rows, 5)
    assert got.keys() == want.keys()
    assert all(len(got[q]) == len(want[q]) for q in want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= recall * sum(map(len, want.values()))
    return got, want


def test_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=48).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1900)]  # many equal vectors
    rows += [(2000, None), (2020, [0.0] * 48), (2040, [float("nan")] * 48), (2060, [None] + [1.0] * 47)]
    got, want = check(spark, rows, 0.9)
    assert got[1500] == want[1500] == [(i, 1.0) for i in (7, 1501, 1502, 1503, 1504)]


def test_small_table_gives_all_candidates(spark):
    got, want = check(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0]), (20, [0.5, 0.5])], 1.0)
    assert got == want
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_ties_go_to_the_smallest_ids_whatever_the_order(spark):
    rng = np.random.default_rng(1)
    vector = rng.integers(1, 9, 16).astype(float)
    rows = [(i, (vector * 2.0 ** (i - 30)).tolist()) for i in range(60)]  # all point the same way
    for _ in range(2):
        got, want = check(spark, [rows[i] for i in rng.permutation(60)], 1.0)
        assert got == want
