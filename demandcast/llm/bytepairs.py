"""Byte-level BPE: texts to ids by a rank file, and ids back to the same bytes.

Texts are cut into pieces before any merging: words with the space before
them, numbers, runs of other signs, white space, and English endings such as
``'re``. The cuts are found without a regular expression. Every character is
reduced to a class, each class is a step of one small automaton, and steps
compose associatively. So a whole batch of texts is scanned in blocks side by
side, as arrays. Each distinct piece is then merged once and remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# What a character means for the cuts. A space that leads a solid character
# joins it; other white space before one stands alone; the rest are blanks.
LETTER, NUMBER, SIGN, ENDING_1, ENDING_2, LEADING_SPACE, LONE_SPACE, BLANK, TEXT_END = range(9)
# What the automaton is in: a piece that is complete, a run, a leading space,
# or an ending with one or two letters to come.
COMPLETE, LETTERS, NUMBERS, SIGNS, LED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
# Letters that form an ending after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = ("s", "t", "m", "d"), ("re", "ve", "ll")

SCAN_WIDTH = 64
CHUNK_CHARS = 1_000_000
_CACHED_PIECES = 1_000_000


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins here), by state and character meaning."""
    following, begins = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    for meaning, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SIGN, SIGNS)):
        following[:, meaning] = run
        begins[[run, LED], meaning] = False
    for meaning, left in ((ENDING_1, ONE_LEFT), (ENDING_2, TWO_LEFT)):
        following[:, meaning] = left
        following[[SIGNS, LED], meaning] = SIGNS  # an apostrophe among other signs is one of them
        begins[[SIGNS, LED], meaning] = False
    following[[ONE_LEFT, TWO_LEFT], LETTER] = COMPLETE, ONE_LEFT
    begins[[ONE_LEFT, TWO_LEFT], LETTER] = False
    following[:, LEADING_SPACE] = LED
    following[:, BLANK] = BLANKS
    begins[BLANKS, BLANK] = False
    return following, begins


def _closure(following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(state maps, their products): every map that a sequence of characters can amount to.

    Map 0 changes nothing, and map ``m + 1`` is that of meaning ``m``.
    """
    maps = [tuple(range(8)), *map(tuple, following.T.tolist())]
    number = {m: i for i, m in reversed(list(enumerate(maps)))}
    for first in maps:  # grows while it is read
        for then in following.T.tolist():
            both = tuple(then[s] for s in first)
            if both not in number:
                number[both] = len(maps)
                maps.append(both)
    products = [[number[tuple(b[s] for s in a)] for b in maps] for a in maps]
    return np.array(maps, np.uint8), np.array(products, np.uint8)


FOLLOWING, BEGINS = _automaton()
MAPS, PRODUCTS = _closure(FOLLOWING)


def _states(maps: np.ndarray) -> np.ndarray:
    """The state after each character, given the characters' maps: a prefix scan over their products."""
    n = len(maps)
    if n <= 1:
        return MAPS[maps, COMPLETE]
    rows = -(-n // SCAN_WIDTH)
    grid = np.zeros(rows * SCAN_WIDTH, np.uint8)
    grid[:n] = maps
    grid = np.ascontiguousarray(grid.reshape(rows, SCAN_WIDTH).T)
    for column in range(1, SCAN_WIDTH):
        grid[column] = PRODUCTS[grid[column - 1], grid[column]]
    before = np.zeros(rows, np.uint8)
    before[1:] = _states(grid[-1])[:-1]
    return MAPS[grid, before].T.reshape(-1)[:n]


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, BLANK (any white space) or SIGN for every code point, as the tokenizer library sees them."""
    import tiktoken

    single = {bytes([i]): i for i in range(256)}
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    chunks = ["".join(points[i:i + 4096]) for i in range(0, len(points), 4096)]
    classes = np.full(0x110000, SIGN, np.uint8)
    for name, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = b"".join(bytes(matcher.encode_ordinary(chunk)) for chunk in chunks).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = name
    return classes


def piece_bounds(texts: list[str], classes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """(the texts, each followed by one character; where pieces begin in that; where the texts end)."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    meaning = classes[points]
    meaning[ends] = TEXT_END
    solid = np.append(meaning[1:] <= SIGN, False)  # whether a letter, number or sign follows
    space = (meaning == BLANK) & solid
    meaning[space] = np.where(points[space] == ord(" "), LEADING_SPACE, LONE_SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    for number, endings in ((ENDING_1, SHORT_ENDINGS), (ENDING_2, LONG_ENDINGS)):
        for ending in endings:
            after = [points[np.minimum(quotes + k + 1, len(points) - 1)] == ord(c) for k, c in enumerate(ending)]
            meaning[quotes[np.logical_and.reduce(after)]] = number
    states = _states(meaning + 1)
    before = np.append(np.uint8(COMPLETE), states[:-1])
    return joined, np.flatnonzero(BEGINS[before, meaning]), ends


class BytePairs:
    """Encodes and decodes by the ranks of one vocabulary."""

    def __init__(self, ranks: bytes, classes: np.ndarray):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # The whole of what it is given is one piece.
        self.merger = tiktoken.Encoding("merge", pat_str="(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.classes = classes
        self.known: dict[str, bytes] = {}
        tokens = dict(sorted((rank, token) for token, rank in table.items()))
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def _ids(self, pieces: list[str]) -> bytes:
        known = self.known
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            new = {p for p in pieces if p not in known}
        if len(known) + len(new) > _CACHED_PIECES:
            known.clear()
            new = set(pieces)
        for piece in new:
            known[piece] = array("I", self.merger.encode_ordinary(piece)).tobytes()
        return b"".join([known[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        joined, begins, ends = piece_bounds(texts, self.classes)
        last = np.searchsorted(begins, ends)  # a text's end begins a piece of its own, which is dropped
        bounds = begins.tolist()
        out, at = [], 0
        for upto in last.tolist():
            pieces = [joined[a:b] for a, b in zip(bounds[at:upto], bounds[at + 1:upto + 1])]
            out.append(np.frombuffer(self._ids(pieces), np.uint32))
            at = upto + 1
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token begins in its text."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The text's bytes: every token's own, laid at its offset (counted from the first one's)."""
        if not len(ids):
            return b""
        shift = np.repeat(self.starts[ids] - offsets, self.sizes[ids])
        return self.bytes[shift + np.arange(offsets[0], offsets[0] + len(shift))].tobytes()


_coders: dict[int, BytePairs] = {}


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_CHARS`` together; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_bytes(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 with_decoded: bool = False) -> DataFrame:
    """Every document's token ids and the byte offset at which each token begins.

    Returns ``doc_id, ids, offsets``, and with ``with_decoded`` also
    ``decoded``, the bytes that the ids stand for, which are always the
    text's. A null or empty text has no ids. Repeated rows are encoded each;
    other columns are ignored; an empty table gives an empty result. Special
    tokens written out in a text are ordinary text.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = f.read()
    # One vocabulary file and a byte for each code point.
    shared = docs.sparkSession.sparkContext.broadcast((hash(ranks), ranks, character_classes()))
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("ids", ArrayType(IntegerType())),
                         StructField("offsets", ArrayType(IntegerType())),
                         *[StructField("decoded", BinaryType())] * with_decoded])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own_ranks, classes = shared.value
        if key not in _coders:
            _coders[key] = BytePairs(own_ranks, classes)
        coder = _coders[key]
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for a, b in _chunks(texts):
                    ids = coder.encode(texts[a:b])
                    offsets = [coder.offsets(i) for i in ids]
                    bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                    columns = [part.column(0).slice(a, b - a),
                               *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x).astype(np.int32)))
                                 for x in (ids, offsets))]
                    if with_decoded:
                        columns.append(pa.array([coder.decode(i, o) for i, o in zip(ids, offsets)], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_bytes(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, text`` from what :func:`encode_bytes` returned."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([encoded.schema["doc_id"], StructField("text", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks.value, np.empty(0, np.uint8))
        for batch in batches:
            texts = [coder.decode(*(np.array(v.values) for v in row)) for row in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=schema.names)

    decoded = encoded.select("doc_id", "ids", "offsets").mapInArrow(decode, schema)
    return decoded.withColumn("text", decoded["text"].cast("string"))
