"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

import demandcast.llm.lexical as L
from demandcast.llm.lexical import ranked_search


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[0-9A-Za-z\u0080-\U0010FFFF]+", text or "")]


def _by_scoring_all(docs, items, top):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    count, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(_terms(t))
    out = set()
    for item, own in wanted.items():
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * count // length
            scores.append((-sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                                * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * m)) for t in own if t in bag), i))
        ranked = sorted((s, i) for s, i in scores if s < 0 and i is not None)[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("held", [200_000, 20])
def test_search_matches_scoring_every_document(spark, monkeypatch, held):
    monkeypatch.setattr(L, "HELD_PAIRS", held)
    monkeypatch.setattr(L, "BLOCK_ITEMS", 7)
    rng = random.Random(4)
    words = ["Árbol", "árbol", "casa", "CASA", "río", "7", "x2", "字典", "the", "the", "the"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(120)]
    docs = [(i, rng.choice(texts)) for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, "--- !"), (None, texts[0]), (1003, "the " * 3000), (1004, texts[1]), (1004, texts[2])]
    items = [(i, rng.choice(texts)) for i in range(15)] + [(3, "río"), (20, None), (21, "nowhere"), (None, "casa-río")]
    docs_table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int").repartition(5)
    got = ranked_search(docs_table, spark.createDataFrame(items, "item_id long, text string"), top=9).collect()
    assert {tuple(r) for r in got} == _by_scoring_all(docs, items, 9) and len({r[:2] for r in got}) == len(got)


def test_empty_tables_give_an_empty_result(spark):
    docs = spark.createDataFrame([(1, "casa")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "casa")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search(docs, items).collect()] == [(1, 1, 1)]
