"""Encode texts to the pieces of a SentencePiece vocabulary and decode them again.

The best segmentation is found by a streaming Viterbi search: only a window
as long as the longest piece is kept, and ids are committed as soon as all
surviving paths agree on a boundary. Memory therefore depends on the
vocabulary, not on the text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHED_WORDS = 800_000
_models: dict[int, "PieceModel"] = {}


class PieceModel:
    """Vocabulary and scores of a SentencePiece model with byte pieces for unknown characters.

    A unigram model's own scores are log-probabilities and are used as they
    are. A merge-ranked model only orders its pieces; a piece of rank r then
    gets the log-probability -log(r + 1), the usual fall of word frequencies.
    """

    def __init__(self, serialized: bytes):
        from sentencepiece import SentencePieceProcessor

        spm = SentencePieceProcessor(model_proto=serialized)
        self.pieces = [spm.id_to_piece(i) for i in range(spm.get_piece_size())]
        scores = [spm.get_score(i) for i in range(len(self.pieces))]
        ranked = scores[-1] <= -1000
        found: dict[str, tuple[float, tuple[int, ...]]] = {}
        self.byte_ids = [0] * 256
        for i, piece in enumerate(self.pieces):
            if spm.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)):
                found[piece] = -math.log(1 - scores[i]) if ranked else scores[i], (i,)
        self.bytes_of = [bytes([self.byte_ids.index(i)]) if spm.is_byte(i) else
                         b"" if spm.is_control(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(self.pieces)]
        self.longest = max(map(len, found))
        self.unknown_score = min(s for s, _ in found.values()) - 10
        self.single = {p for p in found if len(p) == 1}
        # Every beginning of a piece is listed, so a search stops where no piece goes on.
        self.table = {p[:n]: (-math.inf, ()) for p in found for n in range(1, len(p))} | found
        # Where no piece holds a space mark after another character, all paths meet before each word.
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in found)
        self.known: dict[str, bytes] = {}

    def stream(self, symbols: str) -> Iterator[list[int]]:
        """Ids of the best segmentation, in runs committed when the surviving paths meet.

        ``best`` and ``back`` describe the boundaries from the last committed
        one on: the best score up to each, and its last piece as (boundary
        before it, ids). Among equal scores the longer last piece wins.
        """
        table, size = self.table, len(symbols)
        base, best, back = 0, [0.0], [(0, ())]
        for start in range(size):
            here = best[start - base]
            for end in range(start + 1, size + 1):
                piece = table.get(symbols[start:end])
                if piece is None:
                    break
                if end - base == len(best):
                    best.append(-math.inf)
                    back.append((0, ()))
                if here + piece[0] > best[end - base]:
                    best[end - base] = here + piece[0]
                    back[end - base] = start, piece[1]
            if symbols[start] not in self.single:
                if start + 1 - base == len(best):
                    best.append(-math.inf)
                    back.append((0, ()))
                if here + self.unknown_score > best[start + 1 - base]:
                    best[start + 1 - base] = here + self.unknown_score
                    back[start + 1 - base] = start, tuple(self.byte_ids[b] for b in symbols[start].encode())
            if start + 1 == size or (start + 1) % self.longest == 0:
                alive = {base + i for i in range(start + 1 - base, len(best)) if best[i] > -math.inf}
                while len(alive) > 1:
                    last = max(alive)
                    alive.discard(last)
                    alive.add(back[last - base][0] if last > base else base)
                meet = at = alive.pop()
                run = []
                while at > base:
                    at, ids = back[at - base]
                    run.append(ids)
                if run:
                    yield [i for ids in reversed(run) for i in ids]
                    del best[:meet - base], back[:meet - base]
                    base = meet

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``, which gets the model's leading space mark."""
        if not text:
            return b""
        symbols = SPACE + text.replace(" ", SPACE)
        if not self.words_apart:
            return b"".join(np.array(ids, "<i4").tobytes() for ids in self.stream(symbols))
        known, out = self.known, []
        for word in _WORDS.findall(symbols):
            ids = known.get(word)
            if ids is None:
                ids = b"".join([np.array(run, "<i4").tobytes() for run in self.stream(word)])
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                if len(word) < 100:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the leading space; bytes that are no UTF-8 are replaced."""
        text = b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _model(serialized: bytes) -> PieceModel:
    """One model per worker process; tasks share its memory of words."""
    key = hash(serialized)
    if key not in _models:
        _models[key] = PieceModel(serialized)
    return _models[key]


def _broadcast_model(docs: DataFrame, tokenizer_dir: str | None):
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece_ids`` of every row; a null or empty text has no ids. Other columns are ignored."""
    model = _broadcast_model(docs, tokenizer_dir)
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType),
                         StructField("piece_ids", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(model.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                ids = [own.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id, piece_ids``; null ids give an empty text.

    Decoding an encoded text gives the text itself; only the space mark
    U+2581, which the vocabulary uses for a space, comes back as one.
    """
    model = _broadcast_model(encoded, tokenizer_dir)
    schema = StructType([encoded.schema["doc_id"], StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(model.value)
        for batch in batches:
            texts = [own.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, schema)
