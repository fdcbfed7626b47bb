"""Remove long passages that an earlier document already has, wherever they lie in the text.

This is a sparse suffix array, spread over tasks. Of all suffixes of all
documents only those are kept that start at content-selected positions (the
smallest hash of a few words within a sliding window). They are sorted by
their leading words, and each is compared with the one before it. Around a
suffix that several documents share, the match is extended to the left and
right: every passage of the least length that holds it is sorted and compared
with its neighbour in the same way. Repeated passages that overlap are joined
to whole stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, StructField, StructType

from demandcast.llm.spans import SPANS, cut_spans, merge, split_by_ids
from demandcast.runtime import cut_lineage

PASSAGE_WORDS = 50
LEADING_WORDS = 12
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(0).integers(1, 1 << 63, (2, 256), np.uint64)  # for two independent hashes
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
PART_CHARS = 1_000_000  # long texts are read in parts of about this length, to bound memory
_NEXT_WORD = re.compile(r"(?<=[\t-\r ])[^\t-\r ]")

_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64, kept for the longest text so far."""
    if len(_powers_of.get(base, ())) <= n:
        steps = np.full(2 * n + 1, base, np.uint64)
        steps[0] = 1
        _powers_of[base] = np.multiply.accumulate(steps)
    return _powers_of[base][:n]


class WordHashes:
    """Hashes of all runs of words of a text, computed for the whole text at once.

    Words end at ASCII white space; how much of it lies between two words
    does not matter.
    """

    def __init__(self, text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        white = _WHITE[data]
        before = np.concatenate([[True], white[:-1]]) if len(data) else white
        after = np.concatenate([white[1:], [True]]) if len(data) else white
        self.starts = np.flatnonzero(~white & before)
        self.ends = np.flatnonzero(~white & after) + 1
        # Byte positions count only the text's own characters and one space after each word.
        kept = ~white | (np.concatenate([[False], ~white[:-1]]) if len(data) else white)
        rank = np.concatenate([[0], np.cumsum(kept)])
        self._solid = np.where(white, 32, data)[kept]
        self._sums: dict[int, np.ndarray] = {}
        self._from, self._to = rank[self.starts], rank[self.ends]
        self.chars = None if len(text) == len(data) else np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    def runs(self, words: int, which: int = 0) -> np.ndarray:
        """The hash of the run of ``words`` words from each word on that has as many; ``which`` of two hashes."""
        if which not in self._sums:
            terms = _BYTE_VALUES[which][self._solid] * _powers(_BASE, len(self._solid))
            self._sums[which] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        sums = self._sums[which]
        n = max(0, len(self.starts) - words + 1)
        a, b = self._from[:n], self._to[words - 1:words - 1 + n]
        h = (sums[b] - sums[a]) * _powers(_INVERSE, len(sums))[a]
        h ^= h >> np.uint64(29)
        return (h * np.uint64(0xBF58476D1CE4E5B9)) ^ (h >> np.uint64(32))

    def spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code points from each ``first`` word to the start of the word after its ``last``."""
        start = self.starts[first]
        end = np.append(self.starts[1:], self.ends[-1:])[last]
        if self.chars is not None:
            start, end = self.chars[start], self.chars[end]
        return start.astype(np.int32), end.astype(np.int32)


def selected_starts(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` hashes, the position of its smallest (the first of equals)."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.argmin(view, axis=1) + np.arange(len(view))


def parts(text: str, words: int, chars: int = PART_CHARS) -> Iterator[tuple[int, str, int]]:
    """``(offset, part, own)``: a text in parts that overlap, so that each run of ``words`` words lies in one.

    Runs that start within the first ``own`` characters of a part belong to
    it. One more word follows the last of them, where there is one.
    """
    more = re.compile(r"(?:[^\t-\r ]+[\t-\r ]*){%d}" % (words + 1))
    at = 0
    while len(text) - at > chars and (cut := _NEXT_WORD.search(text, at + chars)) and (
            overlap := more.match(text, cut.start())):
        yield at, text[at:overlap.end()], cut.start() - at
        at = cut.start()
    yield at, text[at:] if at else text, len(text) - at


def _suffixes(docs: DataFrame, passage_words: int) -> DataFrame:
    """``doc_id, suffix``: hashes of the leading words of the selected suffixes of each document."""
    schema = StructType([docs.schema["doc_id"], StructField("suffix", LongType())])
    window = passage_words - LEADING_WORDS + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                for _, part, _ in parts(text.as_py(), passage_words):
                    h = WordHashes(part).runs(LEADING_WORDS)
                    found.append(np.unique(h[np.unique(selected_starts(h, window))]))
                    rows.append(i)
            rows = np.repeat(np.array(rows, np.int64), list(map(len, found)))
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(values)],
                                             names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(select, schema)


def _extended(docs: DataFrame, passage_words: int) -> DataFrame:
    """``doc_id, start, end, passage, check``: every passage that holds one of the document's ``suffixes``.

    ``passage`` and ``check`` are two independent hashes of its words.
    """
    schema = StructType([docs.schema["doc_id"], StructField("start", IntegerType()), StructField("end", IntegerType()),
                         StructField("passage", LongType()), StructField("check", LongType())])
    window = passage_words - LEADING_WORDS + 1

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, suffixes) in enumerate(zip(batch.column(1), batch.column(2))):
                known = np.array(suffixes.as_py(), np.int64).view(np.uint64)
                for offset, part, own in parts(text.as_py(), passage_words):
                    words = WordHashes(part)
                    h = words.runs(LEADING_WORDS)
                    first = np.flatnonzero(np.isin(h[selected_starts(h, window)], known))
                    start, end = words.spans(first, first + passage_words - 1)
                    first, start, end = (x[start < own] for x in (first, start, end))
                    hashes = [words.runs(passage_words, which)[first].view(np.int64) for which in (0, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.full(len(first), i))),
                         *map(pa.array, (start + np.int32(offset), end + np.int32(offset), *hashes))], names=schema.names)

    return docs.select("doc_id", "text", "suffixes").mapInArrow(extend, schema)


_REPEATED, _UNDECIDED, _LAST = 1, 2, 3


def compare_neighbours(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key`` a document of smaller ``doc_id`` has too; ``earlier`` is such a document.

    All rows are sorted by key and document, and each is compared with those
    just before it. A key that very many rows share spreads over several
    tasks. A task cannot decide about the document it starts with, so it sets
    those rows aside; they are settled by what the other tasks end with, one
    row a task.
    """
    schema = StructType([*rows.schema.fields, StructField("earlier", rows.schema["doc_id"].dataType),
                         StructField("state", ByteType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, earliest, opening = None, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in key])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            new = np.concatenate([[last is None or (keys[:, 0] != last).any()], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            group = np.cumsum(new)  # 0: still the last one of the batch before
            firsts = ids[np.flatnonzero(new)]
            first = np.concatenate([ids[:1] if earliest is None else np.array([earliest], ids.dtype), firsts])[group]
            state = np.where(ids > first, _REPEATED, 0)
            if opening:
                seen = int(last is None)
                state[(group == seen) & (ids == first)] = _UNDECIDED
                opening = group[-1] == seen
            last, earliest = keys[:, -1], first[-1]
            kept = np.flatnonzero(state)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(kept)).columns, pa.array(first[kept], batch.column("doc_id").type),
                 pa.array(state[kept], pa.int8())], names=schema.names)
        if last is not None:
            ending = dict(zip(key, last.tolist())) | {"earlier": earliest, "state": _LAST}
            types = [*batch.schema.types, batch.schema.field("doc_id").type, pa.int8()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ending.get(name)], of) for name, of in zip(schema.names, types)], names=schema.names)

    order = [*key, "doc_id"]
    nullable = StructType([StructField(f.name, f.dataType) for f in schema])
    marked = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, nullable))
    ends = marked.where(F.col("state") == _LAST).groupBy(*key).agg(F.min("earlier").alias("earlier"))
    settled = (marked.where(F.col("state") == _UNDECIDED).drop("earlier", "state")
               .join(F.broadcast(ends), key).where("earlier < doc_id"))
    return marked.where(F.col("state") == _REPEATED).drop("state").unionByName(settled)


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, removed``: where a document repeats ``passage_words`` or more words of an earlier one.

    Earlier means a smaller id. Each span is a whole repeated stretch; one
    row per document that has any. Every stretch of that length holds a
    selected suffix with its leading words, so none is missed.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    shared = compare_neighbours(cut_lineage(_suffixes(docs, passage_words)), ["suffix"])
    found = cut_lineage(shared.select(F.explode(F.array("doc_id", "earlier")).alias("doc_id"), "suffix")
                        .groupBy("doc_id").agg(F.collect_set("suffix").alias("suffixes")))
    # Exact copies of an earlier text are one repeated passage from end to end.
    texts = docs.select("doc_id", F.md5("text").alias("md5"), F.length("text").alias("n"))
    first = texts.groupBy("md5", "n").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    copies = cut_lineage(texts.join(first, ["md5", "n"]).where("doc_id > a").select("doc_id", "n")
                         .join(found, "doc_id", "left_semi"))
    found = found.join(copies, "doc_id", "left_anti")
    concerned, _ = split_by_ids(docs, found)
    passages = cut_lineage(_extended(concerned.join(found, "doc_id"), passage_words))
    spans = (compare_neighbours(passages, ["passage", "check"]).select("doc_id", "start", "end")
             .unionAll(copies.select("doc_id", F.lit(0), "n")))
    return cut_lineage(_joined(spans))


def _joined(spans: DataFrame) -> DataFrame:
    """One row a document with its spans in order, overlapping ones joined."""
    schema = StructType([spans.schema["doc_id"], StructField("removed", SPANS)])
    lists = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [[{"start": a, "end": b} for a, b in merge([(s["start"], s["end"]) for s in spans.as_py()])]
                      for spans in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=schema.names)

    return lists.mapInArrow(join, schema)


def drop_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages that an earlier document has, and ``removed``: their original spans.

    A passage stays in the document of smallest id. Words match exactly, but
    white space between them may differ. Repeats inside one document stay. A
    document may end up empty; no row is dropped. Null texts and documents
    without an id stay as they are. Rows that repeat an id are read as one
    document, so copies of a row all keep the same text. A column called
    ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    return cut_spans(docs, repeated_passages(docs, passage_words, id_col, text_col), id_col, text_col)
