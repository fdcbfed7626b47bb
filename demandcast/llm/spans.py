"""Cut spans out of document texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Code points ``start`` to ``end`` (exclusive) of a text.
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with merged ``spans`` left out."""
    cuts = [0, *(x for s in spans for x in s), len(text)]
    return "".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2])])


FILTER_BITS = 22


def split_by_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: those whose id may be in ``ids`` (``doc_id``), and those whose id is not.

    Only the first part needs to be shuffled to meet a table of these ids.
    The ids are kept as hashed bits, 64 to a row and 65,536 rows at most
    whatever their number, so the filter can always be broadcast. With many
    more ids than bits the first part nears the whole table, and stays right.
    """
    def at(column: str) -> tuple[Column, Column]:
        place = F.shiftrightunsigned(F.xxhash64(column), 64 - FILTER_BITS)
        return F.shiftright(place, 6), F.element_at(F.lit(masks), (place.bitwiseAND(63) + 1).cast("int"))

    masks = [1 << i for i in range(63)] + [-(1 << 63)]
    word, mask = at("doc_id")
    bits = ids.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    word, mask = at(id_col)
    packed = docs.select(F.struct(*docs.columns).alias("doc"), word.alias("word"), mask.alias("mask"))
    marked = packed.join(F.broadcast(bits), F.col("word") == F.col("_word"), "left")
    maybe = F.coalesce(F.col("_bits").bitwiseAND(F.col("mask")) != 0, F.lit(False))
    return marked.where(maybe).select("doc.*"), marked.where(~maybe).select("doc.*")


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              removed_col: str | None = "removed") -> DataFrame:
    """``docs`` with the spans of ``spans`` (``doc_id, removed``; one row an id) cut out of the text.

    ``removed_col`` lists what was cut, as positions in the original text;
    without that name the columns stay as they were. Rows without spans keep
    their text, null texts included.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(at), batch.column(-1)):
                text, spans = text.as_py(), spans.as_py()
                texts.append(without(text, [(s["start"], s["end"]) for s in spans]) if text and spans else text)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    at = docs.columns.index(text_col)
    own, removed = (_unused(docs.columns, name) for name in ("own_id", "removed_spans"))
    found = spans.select(F.col("doc_id").alias(own), F.col("removed").alias(removed))
    maybe, untouched = split_by_ids(docs, spans, id_col)
    joined = maybe.join(found, F.col(id_col) == F.col(own), "left").drop(own)
    done = joined.mapInArrow(cut, joined.schema).unionByName(untouched.withColumn(removed, F.lit(None).cast(SPANS)))
    if removed_col is None:
        return done.drop(removed)
    return done.withColumn(removed_col, F.coalesce(removed, F.array().cast(SPANS))).drop(removed)


def _unused(columns: list[str], name: str) -> str:
    """``name``, or the first variant of it that no column has."""
    taken = {c.lower() for c in columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(len(taken) + 1))) if n not in taken)
