"""Find and mask personal data in texts.

Patterns propose spans, checksums confirm them where the kind has one (Luhn
for payment cards, mod-97 for bank accounts), and words near a span raise or
lower its score where the pattern alone proves little.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField, StructType)

from demandcast.llm.spans import merge

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 25


class Span(NamedTuple):
    """A finding: code points ``start`` to ``end`` (exclusive) of the text."""

    kind: str
    start: int
    end: int
    score: float


# Digit runs are matched whole and never given back, so no text takes quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
#: Bank account numbers by length, in groups of four with or without spaces.
_IBANS = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
                        + (rf" ?[A-Z0-9]{{{n % 4}}}\b" if n % 4 else r"\b")) for n in range(34, 14, -1)}
_IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Words that make a kind likelier, and words that speak for an ordinary number.
_FOR = {
    "ssn": re.compile(r"\b(?:ssn|social security|tax id|taxpayer)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|contact)\b", re.I),
}
_AGAINST = re.compile(r"\b(?:isbn|order|invoice|item|version|page|serial|part|sku)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their at signs outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card numbers and international phone numbers, by kind and start.

    Within a kind, leftmost matches that do not overlap are taken; those that
    fail the kind's check are dropped and their text is not tried again.
    """
    found = [Span("email", a, b, 1.0) for a, b in _emails(text)]
    if any(d in text for d in "0123456789"):
        found += [Span("ip", m.start(), m.end(), 0.9) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        found += [Span("card", m.start(), m.end(), 1.0) for m in _CARD.finditer(text)
                  if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [Span("phone", m.start(), m.end(), 0.9) for m in _PHONE.finditer(text)
                      if 9 <= len(_digits(m[0])) <= 15]
    return found


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank account numbers, as long as their country makes them.

    For a country whose length is not known, the longest one whose check
    digits fit is taken.
    """
    done = 0
    for start in _IBAN_START.finditer(text):
        if start.start() < done:
            continue
        length = _IBAN_LENGTHS.get(start[0][:2])
        for n in [length] if length else _IBANS:
            account = _IBANS[n].match(text, start.start())
            if account and mod97(account[0].replace(" ", "")):
                done = account.end()
                yield account.span()
                break


def _score(kind: str, text: str, start: int, end: int) -> float:
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    return 0.4 + 0.4 * bool(_FOR[kind].search(f"{before} {after}")) - 0.4 * bool(_AGAINST.search(before))


def find_spans(text: str) -> list[Span]:
    """All findings: the base kinds, then bank accounts and numbers that context confirms.

    A further finding that overlaps an earlier one is left out.
    """
    found = base_spans(text)
    if not re.search("[0-9]{2}", text):
        return found
    more = [Span("iban", a, b, 1.0) for a, b in _accounts(text)]
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        more += [Span(kind, m.start(), m.end(), s) for m in pattern.finditer(text)
                 if (s := _score(kind, text, m.start(), m.end())) >= MIN_SCORE]
    taken = merge([(s.start, s.end) for s in found])
    for span in more:
        at = bisect_left(taken, (span.end,))  # of spans that do not overlap, the last to start before it ends last
        if not at or taken[at - 1][1] <= span.start:
            found.append(span)
            taken.insert(at, (span.start, span.end))
    return found


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share one."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done:s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, findings`` of every row: the spans of :func:`find_spans` in the whole text.

    A null or empty text has no findings.
    """
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("findings", SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all findings masked in ``text_col``; other columns and null texts stay."""
    at = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := x.as_py()) is None else mask(t, find_spans(t)) for x in batch.column(at)]
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)
