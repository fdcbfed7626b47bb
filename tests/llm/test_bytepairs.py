"""Byte-level BPE against the tokenizer library, and back to the same text."""

import base64
import os
import random
import time

import pytest

from demandcast.llm.bytepairs import MAPS, RANK_FILE, BytePairs, character_classes, decode_bytes, encode_bytes

# The split pattern published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


# Texts made up to be awkward: endings, quotes, all kinds of white space, rare and new letters.
ODD_TEXTS = ["", " ", "\n", "  ", "don't", "'s's'sx 's ''s !'re 'llama", "a  b", "a \n b", "\t\tx", "x   y　",
             "5 apples, 12³ ½", " a\u0085b", "नमस्ते दुनिया", "🙂🙂 ok", "'", "''", "' t", "we'VE we've'd",
             "<|endoftext|>", "\x00a\x00", "ẞ\U0001E900\U00030000\U00031350 x", "日本語" * 400]


def test_random_texts_match_the_library(ranks, library):
    rng = random.Random(7)
    signs = ["'", "s", "t", "r", "e", "v", "l", "m", "d", " ", " ", "\n", "\t", " ", "9", "½", "!", "é", "字", "🙂", "́"]
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(20_000)]
    coder = BytePairs(ranks, character_classes())
    got = coder.encode(texts)
    for text, ids in zip(texts, got):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids, coder.offsets(ids)) == text.encode()
    part = got[4], coder.offsets(got[4])
    assert coder.decode(part[0][1:], part[1][1:]) == library.decode_bytes(part[0][1:].tolist())


def test_the_automaton_composes_into_few_maps():
    assert len(MAPS) < 256  # they are numbered in single bytes


def test_tables_round_trip_with_nulls_repeats_and_extra_columns(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(0, None, "x"), (5, "again", "x"), (5, "again", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_bytes(docs, with_decoded=True)
    got = sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in encoded.collect()), key=str)
    assert got == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows), key=str)
    back = decode_bytes(encode_bytes(docs))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encode_bytes(docs.limit(0)).count() == 0


def test_one_long_piece_takes_time_in_proportion(ranks):
    coder = BytePairs(ranks, character_classes())
    text = "".join(random.Random(1).choices("abcdefgh", k=400_000))
    begun = time.perf_counter()
    ids = coder.encode([text])[0]
    assert coder.decode(ids, coder.offsets(ids)).decode() == text
    assert time.perf_counter() - begun < 30
