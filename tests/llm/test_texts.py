"""Personal data, toxicity, digests and piece ids of single texts and small tables."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm.digest import digest_of, likeness, likeness_of, quartile_digest
from demandcast.llm.pieces import MODEL_FILE, PieceModel, decode_pieces, encode_pieces
from demandcast.llm.pii import base_spans, find_spans, mask, mask_personal_data, mod97, personal_data
from demandcast.llm.toxicity import Lexicon, Matcher, context_weight, learn_lexicon, score_texts


def plain_spans(text):
    def valid(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0

    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and valid(d)]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_base_spans_match_plain_patterns():
    rng = random.Random(1)  # random strings, not real data
    for _ in range(20000):
        text = "".join(rng.choice("a@@..1234 5+-()%é") for _ in range(60))
        assert [s[:3] for s in base_spans(text)] == plain_spans(text)


def test_context_and_checksums():
    # Made-up numbers: the account is a published example, the others belong to nobody.
    text = "IBAN GB82 WEST 1234 5698 7654 32, my SSN is 123-45-6789; order item 123-45-6780 and call (212) 555-0143."
    assert [(s.kind, text[s.start:s.end]) for s in find_spans(text)] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"), ("local_phone", "(212) 555-0143")]
    assert not mod97("GB83WEST12345698765432")
    assert mask("a b@c.de f", find_spans("a b@c.de f")) == "a <EMAIL> f"


def test_accounts_end_where_their_country_says():
    # Published example numbers; the last one is made up, with a code that no country has.
    accounts = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332",
                "PL61 1090 1014 0000 0712 1981 2874", "SE4550000000058398257466", "DE89 3704 0044 0532 0130 00",
                "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "XX00 1234 5678 9012"]
    accounts[-1] = next(a for n in range(2, 99) if mod97((a := f"XX{n:02d} 1234 5678 9012").replace(" ", "")))
    for account in accounts:
        for after in ("", ".", " BIC GENODEF1", " 12", " PLEASE PAY", " EUR 2500 NOW"):
            text = f"NO12 3456 {account}{after}"
            assert [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"] == [account], text
    text = " ".join(accounts)
    assert [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"] == accounts
    assert not find_spans("AT62 1904 3002 3457 3201 BIC")


def test_personal_data_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "mail x@y.org", None), (3, "mail x@y.org", None)],
                                 "doc_id long, text string, findings string")
    found = personal_data(docs).orderBy("doc_id").collect()
    assert [len(r["findings"]) for r in found] == [0, 0, 1, 1]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [None, "", "mail <EMAIL>", "mail <EMAIL>"]


def edits(a, b):
    row = {(-1, -1): 0} | {(i, -1): i + 1 for i in range(len(a))} | {(-1, j): j + 1 for j in range(len(b))}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            row[i, j] = min(row[i - 1, j] + 1, row[i, j - 1] + 1, row[i - 1, j - 1] + (x != y))
            if i and j and x == b[j - 1] and a[i - 1] == y:
                row[i, j] = min(row[i, j], row[i - 2, j - 2] + 1)
    return row[len(a) - 1, len(b) - 1]


def test_matcher_finds_words_within_one_edit():
    rng = random.Random(2)
    terms = ["abcab", "bcabca", "cacb", "aabbcc"]
    matcher = Matcher(terms)
    for _ in range(20000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 8)))
        want = min(((e, t) for t in terms if (e := edits(word, t)) == 0 or e == 1 and len(t) >= 5), default=None)
        got = matcher.match(word)
        assert (got and got[::-1]) == want, word


def test_quotation_weighs_less():
    text = 'He said "what a fool" but you fool'
    assert context_weight(text, 16, 20) < 1 < context_weight(text, 30, 34)


def test_learning_holds_on_new_texts(spark):
    rng = random.Random(3)  # invented words stand for abuse and for ordinary language
    plain = [f"{a}{b}{c}" for a in ("so", "ma", "ti") for b in ("rel", "don", "vik") for c in ("a", "um", "es", "or")]
    rude = ["grobnak", "vlixter", "snorpel"]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 6 == 0:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(1000, None, None), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs.drop("toxic"), docs.where("doc_id < 600").drop("text"))
    tests = spark.createDataFrame([*rows[600:], (2000, "sorela grobnka madonum", 1)], docs.schema)
    for r in score_texts(tests, lexicon).collect():
        assert (r["score"] >= 0.7) == bool(r["toxic"]) and 0 <= r["score"] <= 1
    empty = learn_lexicon(docs.drop("toxic"), docs.drop("text").limit(0))
    assert score_texts(docs, empty).agg(F.max("score")).first()[0] < 0.5


def test_a_rare_term_is_learnt(spark):
    """Five of 600 abusive texts are enough if no clean text has the term; a word of every text is none."""
    rng = random.Random(12)
    rows = []
    for i in range(6000):
        words = rng.choices(["river", "market", "winter", "garden", "letter"], k=6)
        if i % 10 == 0:
            words.append("zubrelka" if i < 50 else "gronkast")
        rows.append((i, " ".join([*words, f"n{i}"]), int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    assert lexicon.score("the zubrelka in winter") > 0.7 > lexicon.score("the river in winter")
    assert {t[:4] for t, _ in lexicon.weights} == {"zubr", "gron"}


def test_digests(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("etaoinshrdlu") for _ in range(5)) for _ in range(400)) for _ in range(30)]
    for a, b in zip(texts, texts[1:]):
        changed = a[:-300] + b[:300]
        assert likeness(quartile_digest(a), quartile_digest(changed)) > likeness(quartile_digest(a), quartile_digest(b))
    rows = spark.createDataFrame([(None,), ("",), ("ab",), (texts[0],), (texts[0],)], "text string")
    got = [r[0] for r in rows.select(digest_of(F.col("text"))).collect()]
    assert got[0] == got[1] != got[2] and got[3] == got[4]
    pairs = rows.select(digest_of(F.col("text")).alias("a")).select(likeness_of(F.col("a"), F.col("a")))
    assert [r[0] for r in pairs.collect()] == [1.0] * 5


@pytest.fixture(scope="module")
def serialized():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def test_piece_search_finds_the_best_score(serialized):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for p in proto.pieces:
        if p.type == p.NORMAL:
            p.score = -math.log(1 - p.score)
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    model = PieceModel(serialized)
    rng = random.Random(7)
    alphabet = ["the", "ing", " ", "  ", "a", "Str", "é", "漢", "\n", "----", "\U0001f600", "7"]
    for _ in range(1500):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
        ids = np.frombuffer(model.encode(text), "<i4").tolist()
        assert model.decode(ids) == text
        scores = [sum(library.get_score(i) for i in x) for x in (ids, library.encode(text))]
        assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_pieces_round_trip(spark):
    texts = [None, "", " ", "a  b\n", "x" * 5000, "abc " * 20000, "é\U0001f600\u0000"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece_ids int")
    back = {r["doc_id"]: r["text"] for r in decode_pieces(encode_pieces(docs)).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_capitals_are_found_beside_letters_that_lengthen():
    lexicon = Lexicon({("scumbucket", 0): 9.0, ("scumbucket", 1): 5.0}, -4.0)
    plain, lengthened = "You SCUMBUCKET", "You SCUMBUCKET İ"
    assert lexicon.score(plain) == lexicon.score(lengthened) > 0.9


def test_very_many_findings_take_time_in_proportion():
    import time
    # Made-up account numbers and addresses.
    text = "AT61 1904 3002 3457 3201, a@b.example; " * 50_000
    begun = time.perf_counter()
    assert len(find_spans(text)) == 100_000
    assert time.perf_counter() - begun < 60
