"""Near duplicates against a brute-force version."""

import random

import xxhash

from demandcast.llm.components import connected_components
from demandcast.llm.simhash import fingerprint, keep_one_each, near_duplicates


def slow_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join("\0" if c in " \t\n\x0b\x0c\r" else c for c in lower).split("\0") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def texts():
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "delta", "Été", "x\x1cy", "of"]
    long = [" ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(900)) for _ in range(12)]
    out = [None, "", " \n", "one", "One two", "one TWO", *long, long[0]]
    for t in long:
        for _ in range(6):
            parts = t.split(" ")
            for _ in range(rng.randrange(1, 4)):
                parts[rng.randrange(len(parts))] = "changed"
            out.append(" ".join(parts))
    return out


def test_fingerprints_and_groups(spark):
    rows = list(enumerate(texts()))
    prints = {i: slow_fingerprint(t or "") for i, t in rows}
    assert all(fingerprint(t or "") == prints[i] for i, t in rows)
    want = groups([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    assert len(set(want.values())) < len(want) - 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = keep_one_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    order = rng.sample(range(100, 160), 60)
    links = list(zip(order, order[1:])) + [(1, n) for n in range(2, 40)] + [(50, 51), (51, 50), (51, 51), (70, 70)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == groups(links[:-1], nodes) and len(got) == len(nodes)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
