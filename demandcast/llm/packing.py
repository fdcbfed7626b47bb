"""Cut documents into token pieces and pack the pieces into sequences of fixed capacity.

Packing follows the sum-of-squares rule: a piece goes to the open sequence
for which the sum of squared counts of open sequences per remaining gap
becomes smallest, so no gap size piles up that later pieces cannot fill. A
new sequence is opened only where no open one has room. Pieces are packed
longest first in groups of bounded size, one group per task at a time; the
state of a group is its open sequences, never its pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from demandcast.runtime import fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

# Byte-level BPE never merges across a single space between two other
# characters, so text is cut there and each distinct word is encoded once.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_WIDE_GAP = re.compile(r"\s\s")
_CACHED_WORDS = 1_000_000
# The vocabulary writes every byte as one printable character: itself if it is one, else from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_LETTERS = "".join(c for c in map(chr, range(0x530)) if c.isalpha())  # no later Unicode version changes these
# What the tokenizer merges apart from the rest: letters, digits or symbols, and a line break before any of them.
# Apostrophes and "<" are left to the tokenizer, as contractions and special tokens begin with them.
_UNIT = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[!-&(-/:;=-@\[-`{{-~]+|\n(?=\S)")
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer, remembering the ids of words seen before."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}  # ids of a word with the space before it
        self.inner: dict[str, bytes] = {}  # ids of a unit inside a word

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        if max(len(self.known), len(self.inner)) + len(words) > _CACHED_WORDS:
            self.known.clear()
            self.inner.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self._word(word)

    def _word(self, word: str) -> bytes:
        """Ids of a new word with the space before it; units that other words share are merged once."""
        text = f" {word}"
        units = _UNIT.findall(text)
        if "".join(units) != text:
            return self._ids(text)
        start = units[0][1:]
        if start not in self.known:
            self.known[start] = self._merged(units[0])
        for unit in units[1:]:
            if unit not in self.inner:
                self.inner[unit] = self._merged(unit)
        return b"".join([self.known[start], *[self.inner[u] for u in units[1:]]])

    def _merged(self, unit: str) -> bytes:
        """Ids of what the tokenizer merges as one unit, straight from its model."""
        signs = unit.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        first, *words = _WORD_START.split(text) if _WIDE_GAP.search(text) else text.split(" ")
        known = self.known
        try:
            rest = [known[w] for w in words]
        except KeyError:
            self._learn(set(words))
            rest = [known[w] for w in words]
        return b"".join([self._ids(first), *rest])


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and definition; tasks share its memory of words."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, tokens: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids, followed by an end id, in pieces of at most ``tokens``.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0,
    the ids of its document before it, its own count, and its ids as
    little-endian unsigned 32-bit integers. Only documents longer than
    ``tokens`` are cut; their first piece holds the remainder. A null or
    empty text is the end id alone. Other columns are ignored; repeated rows
    are separate documents; an empty table gives an empty result.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    end = np.array([END_ID], "<u4").tobytes()
    schema = StructType([
        StructField("doc_id", docs.schema[id_col].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    data = encoder.encode(text.as_py() or "") + end
                    n = len(data) // 4
                    at = 0
                    while at < n:
                        upto = at + ((n - at) % tokens or tokens)
                        row.append(i)
                        piece.append(0 if at == 0 else piece[-1] + 1)
                        start.append(at)
                        length.append(upto - at)
                        ids.append(data[4 * at:4 * upto])
                        at = upto
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class OpenSequences:
    """The open sequences of one group by remaining gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset in it) for a piece of ``length``."""
        gaps = np.flatnonzero(self.counts[length:self.capacity])
        if len(gaps):
            # Moving a sequence from gap g to g - length changes the sum of
            # squares by 2 (count[g - length] - count[g] + 1); full ones leave it.
            change = np.where(gaps > 0, self.counts[gaps], 0) - self.counts[gaps + length]
            gap = int(gaps[np.argmin(change)]) + length
            self.counts[gap] -= 1
            seq = self.by_gap[gap].pop()
        else:
            gap, seq = self.capacity, self.opened
            self.opened += 1
        if gap > length:
            self.counts[gap - length] += 1
            self.by_gap[gap - length].append(seq)
        return seq, self.capacity - gap


def pack_pieces(pieces: DataFrame, groups: int, tokens: int = SEQUENCE_TOKENS,
                order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    ``order`` decides among pieces of equal length.

    Lengths must lie between 1 and ``tokens``. Every sequence is filled
    without gaps from offset 0. Documents are dealt by a hash of their id to
    ``groups`` groups (see :func:`packing_groups`), each packed on its own,
    which costs at most a few sequences a group. Other columns pass through;
    columns already called ``sequence_id`` or ``offset`` are replaced. The
    result depends only on the rows, so a lost task gives the same again.
    """
    pieces = pieces.drop("sequence_id", "offset")
    dealt = (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
             .repartition(groups, "_group")
             .sortWithinPartitions("_group", F.desc("length"), *order))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, OpenSequences(tokens)
        for batch in batches:
            seqs, offsets = [], []
            for g, length in zip(batch.column("_group").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, state = g, OpenSequences(tokens)
                seq, offset = state.place(length)
                seqs.append((g << 40) + seq)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(seqs, pa.int64()), pa.array(offsets, pa.int64())],
                names=schema.names)

    return dealt.mapInArrow(pack, schema)


def packing_groups(docs: DataFrame, group_docs: int = 50_000) -> int:
    """How many groups to pack ``docs`` in, for about ``group_docs`` documents each."""
    return max(1, round(docs.count() / group_docs))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs``: the rows of :func:`token_pieces` with their places.

    The pieces are stored once in the shared folder. Only their lengths are
    sorted and packed; the token ids then join their places by row number,
    so no task holds the ids of a whole group.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer_dir, tokens).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    places = pack_pieces(pieces.select("doc_id", "piece", "length", "row"), packing_groups(docs), tokens,
                         order=("doc_id", "piece", "row"))
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").drop("row")
