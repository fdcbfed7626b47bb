"""Token pieces and packing: exact ids, gapless sequences, few of them."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm.packing import OpenSequences, WordEncoder, pack_documents, pack_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_words_give_the_tokenizer_ids(tokenizer):
    encoder = WordEncoder(open(PATH, encoding="utf-8").read())
    rng = np.random.default_rng(3)
    texts = ["", " ", "a  b", "a \n \n b", "x<|endoftext|> y", "it's  1,234\t\t9 é漢😀   z", "a" * 3000]
    texts += ["".join(rng.choice(list("ab 1.\n\t'sé   "), 40)) for _ in range(2000)]
    # Words of several scripts, some with a stop, which take the direct route.
    letters = list("abzéßñÿŁžΩжЯհ字ـ́")
    texts += [" ".join("".join(rng.choice(letters, rng.integers(1, 9))) + rng.choice(["", ".", ",", "!?", "'"])
                       for _ in range(6)) for _ in range(3000)]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)


def test_units_that_words_share_are_merged_once(tokenizer, monkeypatch):
    encoder = WordEncoder(open(PATH, encoding="utf-8").read())
    merged, merge = [], encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda unit: merged.append(unit) or merge(unit))
    # Made-up texts: words joined by symbols, digits, line breaks and what looks like a special token.
    rng = np.random.default_rng(5)
    parts = ["ab", "Zé", "жук", "12", ".", "$$$", "***", "\n", "\n\n", "'s", "<|endoftext|>", "<", "²", "_", "é\u0301"]
    texts = ["a house house, house. house$$$ one\nhouse two\nhouse", "a b\n", "a b\n\n", "a "]
    texts += [" ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(5)) for _ in range(3000)]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)
    assert " house" in merged and len(merged) == len(set(merged))


def test_documents_are_whole_and_sequences_gapless(spark, tokenizer):
    # Made-up texts: null, empty, long, repeated rows, and columns named like the result's.
    texts = [None, "", "one two", "word " * 3000, "one two", *[f"text {i} " * (i % 90) for i in range(300)]]
    rows = [(i, t, 5, 7) for i, t in enumerate(texts)] + [(2, "one two", 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, sequence_id long")
    got = pack_documents(docs).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        if i == 2:
            assert [ids for _, _, ids in pieces[i]] == [want, want]
            continue
        parts = sorted(pieces[i])
        assert [x for _, _, ids in parts for x in ids] == want
        assert [p for p, _, _ in parts] == list(range(-(-len(want) // 1024)))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r["length"] for r in got)
    assert len(places) <= 1.02 * total / 1024 + 2


def test_sum_of_squares_choice():
    state = OpenSequences(10)
    assert state.place(6) == (0, 0)  # gap 4
    assert state.place(6) == (1, 0)  # gap 4
    assert state.place(7) == (2, 0)  # gap 3
    seq, offset = state.place(3)     # the two gaps of 4 weigh most, but filling one leaves a gap of 1
    assert (seq, offset) in ((0, 6), (1, 6), (2, 7))
    counts = state.counts.copy()
    assert (counts[:10] ** 2).sum() <= 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs).count() == 0
    pieces = spark.createDataFrame([(1, 0, 4), (2, 0, 6), (3, 0, 10)], "doc_id long, piece int, length long")
    assert len({r["sequence_id"] for r in pack_pieces(pieces, 1, 10).collect()}) == 2
