"""Remove lines, paragraphs or phrases that an earlier document, or the same one, already has.

A short line that occurs elsewhere too, such as a greeting or a closing
bracket, says little. Several in a row say that text was copied. So repeats are
judged by runs of repeated units, not one by one. Copied text often starts or
ends within a line, or is wrapped anew; only phrases find it then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from demandcast.llm.skew import join_counted
from demandcast.llm.spans import SPANS, cut_spans
from demandcast.runtime import cut_lineage

#: A unit with what ends it: a line; lines up to the next blank one; or a phrase, up to the first punctuation mark
#: after 20 characters without one. Where a phrase ends depends on these characters only, not on where the text began.
UNITS = {"line": re.compile(r"[^\n]*\n|[^\n]+"),
         "paragraph": re.compile(r"(?:[^\n]*\S[^\n]*(?:\n|$))+(?:[^\S\n]*\n)*|(?:[^\S\n]*\n)+|[^\n]+"),
         "phrase": re.compile(r"(?:[^\n.!?,;:]{0,19}[.!?,;:]+)*[^\n.!?,;:]*[.!?,;:]*[^\S\n]*\n?")}
RUN_CHARS = 120  # least length of a run of repeated units, about twenty words


def normalised(unit: str) -> str:
    """Case folded and white space collapsed: what makes two units the same."""
    return " ".join(unit.casefold().split())


def unit_digests(docs: DataFrame, unit: str = "line", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, number, start, end, size, high, low`` of every unit that is not blank.

    ``number`` counts a document's units, ``size`` is the length once
    normalised, and ``high, low`` are the halves of a 128-bit digest.
    """
    from xxhash import xxh3_128_digest

    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType),
                         *(StructField(c, IntegerType()) for c in ("number", "start", "end", "size")),
                         StructField("high", LongType()), StructField("low", LongType())])
    pattern = UNITS[unit]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places, digests = [], [], []
            for i, text in enumerate(batch.column(1)):
                number = 0
                for m in pattern.finditer(text.as_py() or ""):
                    content = normalised(m[0])
                    if content:
                        row.append(i)
                        places.append((number, m.start(), m.end(), len(content)))
                        digests.append(xxh3_128_digest(content.encode()))
                        number += 1
            places = np.array(places, np.int32).reshape(-1, 4)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *map(pa.array, places.T.copy()),
                 *map(pa.array, halves.T.copy())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(digest, schema)


def repeated_units(docs: DataFrame, unit: str = "line", run_chars: int = RUN_CHARS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, removed``: for each document with repeats, the spans of all long enough runs seen earlier.

    The earliest occurrence of a unit, by document id and then position, is
    the one that stays. Occurrences are counted per digest before the shuffle;
    a line that a large part of all documents share is joined without one.
    """
    units = cut_lineage(unit_digests(docs, unit, id_col, text_col).where("doc_id IS NOT NULL"))
    place = F.struct("doc_id", "start")
    repeated = (units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1"))
    again = join_counted(units, cut_lineage(repeated), ["high", "low"], units.count()).where(place > F.col("first"))
    # Units that follow each other have the same difference between their number and their place among the repeats.
    run = F.col("number") - F.row_number().over(Window.partitionBy("doc_id").orderBy("number"))
    runs = (again.select("doc_id", "start", "end", "size", run.alias("run")).groupBy("doc_id", "run")
            .agg(F.sum("size").alias("size"), F.collect_set(F.struct("start", "end")).alias("spans"))
            .where(F.col("size") >= run_chars))
    return cut_lineage(runs.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("spans"))).cast(SPANS).alias("removed")))


def drop_repeated_units(docs: DataFrame, unit: str = "line", run_chars: int = RUN_CHARS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated units, and ``removed``: their spans in the original text.

    Units are the same if they agree after case folding and collapsing white
    space. Repeated units go if those in a row, blank ones aside, have
    ``run_chars`` characters or more in all; 1 removes every repeat. Blank
    units always stay. A document may end up empty; no row is dropped. Null
    texts and documents without an id stay as they are. Rows that repeat an id
    are read as one document, so copies of a row all keep the same text. A
    column called ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    return cut_spans(docs, repeated_units(docs, unit, run_chars, id_col, text_col), id_col, text_col)
