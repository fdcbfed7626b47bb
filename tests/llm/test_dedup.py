"""Repeated lines and passages against brute force."""

import random
import re

import numpy as np

from demandcast.llm.lines import drop_repeated_units
from demandcast.llm.passages import WordHashes, compare_neighbours, drop_repeated_passages, parts
from demandcast.llm.queries import drop_repeated_phrases_job


def cut(text, spans):
    return "".join(c for i, c in enumerate(text) if not any(a <= i < b for a, b in spans))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, removed string")


def results(df):
    return {r["doc_id"]: (r["text"], [(s["start"], s["end"]) for s in r["removed"]]) for r in df.collect()}


def test_lines(spark):
    texts = ["One two three four five\nshort\nOther words that stand here alone", None, "",
             "short\n  one TWO three  four five \nlast words of this text now", "One two three four five",
             "same words in a line\nsame words in a line\n"]
    got = results(drop_repeated_units(table(spark, texts), run_chars=20))
    assert got[0] == (texts[0], []) and got[1] == (None, []) and got[2] == ("", [])
    assert got[3] == ("last words of this text now", [(0, 6), (6, 34)])
    assert got[4] == ("", [(0, 23)]) and got[5] == ("same words in a line\n", [(21, 42)])
    assert drop_repeated_units(table(spark, texts).limit(0)).count() == 0


def test_short_lines(spark):
    texts = ["All rights reserved.\n\n}\n你好世界\nfirst", "all  rights reserved.\n\n}\n你好世界\nsecond\n}"]
    got = results(drop_repeated_units(table(spark, [*texts, texts[0]]), run_chars=1))
    assert got[0] == (texts[0], [])
    assert got[1] == ("\nsecond\n", [(0, 22), (23, 25), (25, 30), (37, 38)])
    assert got[2][0] == "\n"


def brute_lines(texts, run_chars):
    seen, out = set(), []
    for text in texts:
        lines, run, spans, at = [], [], [], 0
        for line in (text or "").splitlines(keepends=True):
            key = " ".join(line.casefold().split())
            if key:
                lines.append((key in seen, len(key), (at, at + len(line))))
                seen.add(key)
            at += len(line)
        for again, size, span in [*lines, (False, 0, None)]:
            if again:
                run.append((size, span))
                continue
            if sum(s for s, _ in run) >= run_chars:
                spans += [s for _, s in run]
            run = []
        out.append((cut(text, spans) if text else text, spans))
    return out


def test_runs_of_lines_match_brute_force(spark):
    """A lone short line that occurs elsewhere stays; a block of repeated lines goes."""
    rng = random.Random(8)
    lines = [" ".join(rng.choices(["One", "two", "three", "é"], k=rng.randint(1, 5))) for _ in range(60)] + ["", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)] + [None, ""]
    got = results(drop_repeated_units(table(spark, texts), run_chars=40))
    want = brute_lines(texts, 40)
    assert [got[i] for i in range(len(texts))] == want
    assert 10 < sum(bool(spans) for _, spans in want) < 75


def test_documents_with_columns_named_like_helpers(spark):
    block = "the same words stand here twice and are long enough to count\n" * 2
    docs = spark.createDataFrame([(i, block, "x", "y", 1, 2, 3) for i in range(3)],
                                 "doc_id long, text string, _id string, own_id string, _word int, removed_spans int, _bits int")
    got = drop_repeated_units(docs).collect()
    # The second line of the first document repeats the first, but is too short to go alone.
    assert sorted(len(r["text"]) for r in got) == [0, 0, len(block)]
    assert all(r["_id"] == "x" and r["removed_spans"] == 2 and r["own_id"] == "y" for r in got)


def test_passages_within_lines(spark, tmp_path):
    """A passage copied into the middle of other lines goes, up to the phrases that it shares with them."""
    # Made up for the test: numbered words, twelve to a phrase.
    passage = ", ".join(" ".join(f"word{i}" for i in range(at, at + 12)) for at in range(0, 60, 12))
    texts = [f"The first document opens with this and then {passage} before it closes.", "Nothing of it here.",
             f"Another one, on one more subject, quotes {passage.replace(', ', ',' + chr(10))} and goes on."]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = results(drop_repeated_phrases_job(spark, str(tmp_path)))
    assert [got[i] for i in (0, 1)] == [(t, []) for t in texts[:2]]
    assert got[2][0] == texts[2][:texts[2].index("word12")] + texts[2][texts[2].index("word48"):]


def test_paragraphs(spark):
    texts = ["a b c d\ne f g h\n\nz z z z z", "x x x x x\n\nA b c d e f g h\n\nend"]
    got = results(drop_repeated_units(table(spark, texts), unit="paragraph", run_chars=1))
    assert got[1][0] == "x x x x x\n\nend"


def brute_passages(texts, n):
    seen, out = {}, {}
    for i, text in enumerate(texts):
        words = list(re.finditer(r"[^ \t\n\x0b\x0c\r]+", text or ""))
        spans = []
        for a in range(len(words) - n + 1):
            key = " ".join(w[0] for w in words[a:a + n])
            if seen.setdefault(key, i) < i:
                end = words[a + n].start() if a + n < len(words) else words[a + n - 1].end()
                spans.append((words[a].start(), end))
        copy = text in texts[:i] and len(words) >= n  # goes from end to end
        out[i] = text if text is None else "" if copy else cut(text, spans)
    return out


def test_passages(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    shared = [some(rng.choice((30, 49, 50, 51, 80, 200))) for _ in range(25)]
    texts = [None, "", " ".join(some(49)), "same " * 300]
    for _ in range(150):
        parts = [w for _ in range(rng.randrange(1, 5)) for w in (some(rng.randrange(60)) + rng.choice(shared))]
        texts.append("".join(w + rng.choice((" ", "\n", "  ")) for w in parts).strip())
    texts += ["same " * 300, texts[10], texts[10] + " more"]
    got = results(drop_repeated_passages(table(spark, texts)))
    want = brute_passages(texts, 50)
    assert {i: t for i, (t, _) in got.items()} == want
    assert all(t is None or t == cut(texts[i], spans) for i, (t, spans) in got.items())
    assert sum(t != texts[i] for i, t in want.items()) > 80
    assert drop_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_long_texts_in_parts():
    """Every run of words belongs to one part, with the same place and hash as in the whole text."""
    rng = random.Random(6)
    for chars in (1, 7, 40, 5000):
        text = "".join("é" * rng.randint(0, 3) + "x" * rng.randint(0, 12) + rng.choice((" ", "\n", "  ")) for _ in range(400))
        whole = WordHashes(text)
        n = len(whole.runs(5))
        want = list(zip(*map(list, whole.spans(*(k + np.arange(n) for k in (0, 4)))), whole.runs(5), whole.runs(5, 1)))
        got = []
        for offset, part, own in parts(text, 5, chars):
            words = WordHashes(part)
            n = len(words.runs(5))
            start, end = words.spans(*(k + np.arange(n) for k in (0, 4)))
            got += [(a + offset, b + offset, *h) for a, b, *h in zip(start, end, words.runs(5), words.runs(5, 1)) if a < own]
        assert got == want
    assert list(parts("", 5)) == [(0, "", 0)]


def test_neighbours_of_a_key_that_most_rows_share(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(900), rng.choice([5, 5, 5, rng.randrange(300)])) for _ in range(4000)]
    found = compare_neighbours(spark.createDataFrame(rows, "doc_id long, key long").repartition(5), ["key"]).collect()
    first = {}
    for doc, key in rows:
        first[key] = min(doc, first.get(key, doc))
    assert sorted((r["doc_id"], r["key"]) for r in found) == sorted(r for r in rows if r[0] > first[r[1]])
    assert all((r["earlier"], r["key"]) in set(rows) and r["earlier"] < r["doc_id"] for r in found)
    assert {(first[r["key"]], r["key"]) for r in found} <= {(r["earlier"], r["key"]) for r in found}
