"""The corpus pipeline on odd documents, stage by stage."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, words=90):
    """Made-up text that no other seed shares."""
    return " ".join(f"w{seed}x{i * 37 % 101}" for i in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A tables folder with nulls, copies, shared passages, abuse and personal data, made up for the test."""
    base = os.fspath(tmp_path_factory.mktemp("corpus"))
    shared = _prose("s", 70)
    texts = [None, "", _prose(1), _prose(1), f"{_prose(2)} {shared}", f"{_prose(3)} {shared}",
             f"{_prose(4)} write to someone@example.org now", "you vile scumbucket " + _prose(5)]
    abuse = [f"you vile scumbucket {_prose(i)}" for i in range(100, 130)]
    clean = [_prose(i) for i in range(200, 260)]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts + abuse + clean)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int("scumbucket" in (t or ""))) for i, t, *_ in rows if i > 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), COLUMNS)
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not set(seen["toxicity"]) & {7, *range(8, 38)} and set(seen["toxicity"]) >= {0, 1, 2, 3, 4, 5, 6, *range(38, 98)}
    # The null and the empty text have no words, so they are near duplicates, as are the two copies.
    assert set(seen["toxicity"]) - set(seen["near_duplicates"]) == {1, 3}
    assert seen["repeated_passages"][4] == f"{_prose(2)} {_prose('s', 70)}" and seen["repeated_passages"][5] == f"{_prose(3)} "
    assert seen["personal_data"][6] == f"{_prose(4)} write to <EMAIL> now" and seen["personal_data"][0] is None


def test_the_whole_run_packs_every_kept_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 65
    assert packed.where("offset + length > 1024").count() == 0


def test_empty_documents_pass_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
