"""Shards of equal size and mixture."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from demandcast.llm.sharding import interleave


def test_equal_counts_and_mixture(spark):
    # One source holds most rows, one is null, one is empty text; ids repeat.
    sources = ["big"] * 3000 + [None] * 240 + [""] * 120 + [f"s{i}" for i in range(13)]
    rows = [(i // 2, s, "x") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    got = interleave(docs, "source", F.col("doc_id"), 24, bucket_rows=100).collect()
    assert len(got) == len(rows)
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    counts = [len(v) for v in shards.values()]
    assert set(shards) == set(range(24)) and max(counts) - min(counts) <= 1
    for rs in shards.values():
        assert sorted(r["slot"] for r in rs) == list(range(len(rs)))
        mix = Counter(r["source"] for r in rs)
        for source, n in Counter(sources).items():
            assert abs(mix[source] - n / 24) <= 2


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(5)], "doc_id long, source string")
    assert len({r["shard"] for r in interleave(docs, "source", F.col("doc_id"), 24).collect()}) == 5
    assert interleave(docs.limit(0), "source", F.col("doc_id"), 24).count() == 0
