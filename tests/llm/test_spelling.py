"""Spelling variants against comparing all pairs of words."""

import random
from collections import Counter

import demandcast.llm.spelling as S
from demandcast.llm.spelling import count_words, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_all_pairs(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def _words(seed, size, letters="abÿ"):
    """Random words over few letters, so that many are near; made up for the test."""
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(2, 9))): rng.choice([1, 2, 3, 30, 40, 500, 5000]) for _ in range(size)}


def _got(spark, counts):
    table = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = table.collect()
    assert len(rows) == len(counts)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_variants_match_all_pairs(spark):
    counts = _words(1, 1500) | {"ab\U0001F642cdefg": 3, "abcdefg": 700, "x" * 300: 2, "x" * 301: 50}
    assert _got(spark, counts) == _by_all_pairs(counts)


def test_split_buckets_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE_WORDS", 5)
    counts = _words(2, 400, "ab")
    assert _got(spark, counts) == _by_all_pairs(counts)


def test_blocks_of_one_bucket_are_all_compared():
    """One bucket of more rows than two blocks have, without Spark."""
    import numpy as np
    words = sorted({"aaaa" + "".join(random.Random(i).choices("bcd", k=3 + i % 2)) for i in range(3000)} | {
        f"aaaa{a}{b}{c}" for a in "efghijklm" for b in "efghijklm" for c in "efghijklm"})
    none = np.zeros(len(words), np.int64)
    i, j = S.near_pairs(words, none, none, none > 0, none, 7)
    got = {(words[a], words[b]) for a, b in zip(i, j)}
    assert len(words) > 2 * S.BLOCK_ROWS and len(got) == len(i)
    assert got == {(a, b) for k, a in enumerate(words) for b in words[k + 1:] if min(len(a), len(b)) == 7 and _one_edit(a, b)}


def test_word_counts_of_odd_texts(spark):
    rows = [(1, "Straße STRASSE straße, Ünder-ünderly ÜNDERLY"), (1, "straßen Straßen"), (2, None), (3, ""), (None, "straßen×x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = dict(map(tuple, count_words(docs, 6).collect()))
    assert got == {"straße": 2, "strasse": 1, "ünderly": 1, "Ünderly": 1, "straßen": 2, "straßen×x": 1}
    assert count_words(docs, 6, lambda doc_id, word: word[:-1] if doc_id == 1 else word).where("word = 'straß'").count() == 0
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def test_counter_flushes_add_up(spark, monkeypatch):
    monkeypatch.setattr(S, "COUNTED_WORDS", 3)
    texts = [" ".join(random.Random(i).choices(["lantern", "lanterns", "harvest", "harvests", "orchard"], k=9)) for i in range(50)]
    got = dict(map(tuple, count_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()))
    assert got == Counter(" ".join(texts).split())
