"""Near-duplicate detection with 64-bit similarity fingerprints.

Documents with alike word shingles get fingerprints that differ in few bits.
All pairs within the allowed distance are found by meeting in the middle:
every distinct fingerprint emits itself and all variants within half the
distance; two fingerprints within the distance share a variant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from demandcast.llm.components import connected_components
from demandcast.llm.spans import split_by_ids
from demandcast.runtime import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned 64-bit integer.

    ASCII letters are lower-cased, words end at ASCII white space. A bit is
    set if more than half the hashes of all shingles, repeats included, have
    it. A text with fewer words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - k] + 1]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())],
                      np.uint64)
    # Count each bit: eight bytes are summed at once, 255 rows at most before a byte is full.
    spread = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & _LOW_BITS
    sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    majority = (counts > len(hashes) / 2).T.reshape(64)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` of every document (bits: signed 64-bit; a null text is empty)."""
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("bits", LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(compute, schema)


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that connect all close ones.

    For a distance of 2 (or 3, rounded down to 2 by the halving) each
    fingerprint emits 65 variants. Those that meet on a variant differ from
    it in one bit at most, so a variant's group is a bit mask of bounded
    size, summed before the shuffle however many fingerprints meet. Every
    member is linked to the smallest one and the distance is verified.
    """
    if distance != 2:
        raise ValueError("variants are built for a distance of 2")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    met = (prints.select("bits", F.explode(flips).alias("flip"))
           .select(F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"), "flip")
           .groupBy("variant")
           .agg(F.bit_or("flip").alias("flipped"), F.max((F.col("flip") == 0).cast("int")).alias("itself"))
           .where(F.bit_count("flipped") + F.col("itself") > 1))
    members = F.filter(flips, lambda f: F.when(f == 0, F.col("itself") == 1)
                       .otherwise(F.col("flipped").bitwiseAND(f) != 0))
    group = F.transform(members, lambda f: F.col("variant").bitwiseXOR(f))
    return (met.select(group.alias("group"))
            .select(F.array_min("group").alias("a"), F.explode("group").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked through close fingerprints.

    One row per input row. ``fingerprint`` is 16 hexadecimal digits and
    ``component_id`` the smallest id among all documents that can be reached
    over links, the document itself included. Texts without words share the
    fingerprint 0 and link like others. Copies are merged before the search,
    so large groups of copies cost one fingerprint.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(close_pairs(distinct, distance))
    linked = distinct.join(parts, distinct["bits"] == parts["node"], "left").select(
        distinct["bits"], "first_id", F.coalesce("component", distinct["bits"]).alias("part"))
    least = linked.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = linked.join(least, "part").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id from every group of near duplicates.

    All columns stay as they are. Rows that repeat an id count as copies.
    Documents without an id are kept, as nothing can name their group.
    """
    named = docs.where(F.col(id_col).isNotNull())
    groups = cut_lineage(near_duplicates(named, shingle_words, distance, id_col, text_col)
                         .select("doc_id", "component_id"))
    lost = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    # Only documents that may go are shuffled with their texts.
    concerned, alone = split_by_ids(named, lost.union(repeated), id_col)
    kept = concerned.join(lost.withColumnRenamed("doc_id", id_col), id_col, "left_anti").dropDuplicates([id_col])
    return kept.unionByName(alone).unionByName(docs.where(F.col(id_col).isNull()))
