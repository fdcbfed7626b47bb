"""Ranked search of all documents for the words of given items, scoring equal bags of words once.

Only the items' own words matter for a score. A document is therefore reduced
to its bag: how often it has each of these words. Many documents, copies above
all, then have the same bag and the same length factor. They form a class,
which is scored once; its members share the score and follow in order of id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from demandcast.runtime import cut_lineage

# Digits, letters and everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TOP = 50
BLOCK_ITEMS = 500      # items searched for in one pass; their words are what is broadcast
CLASS_ROWS = 256
HELD_PAIRS = 200_000   # candidates a task holds before it keeps the best of each item


def terms(text: str | None) -> list[bytes]:
    """The text's terms as UTF-8, A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[dict]:
    """The terms of every item, ``BLOCK_ITEMS`` items at a time. Rows that share an id are one item."""
    block: dict = {}
    for row in items.select(id_col, text_col).orderBy(id_col).toLocalIterator():
        if row[0] not in block and len(block) == BLOCK_ITEMS:
            yield block
            block = {}
        block.setdefault(row[0], set()).update(terms(row[1]))
    if block:
        yield block


def term_bags(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, bag, high, low``: all terms of a document counted, and its bag with a 128-bit hash.

    A bag holds, for each term of the vocabulary that occurs, its number and
    its count as pairs of 32-bit integers.
    """
    from xxhash import xxh3_128_digest

    number = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("n", LongType()),
                         StructField("bag", BinaryType()), StructField("high", LongType()), StructField("low", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = number.value
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                lengths.append(len(found))
                counts = sorted((own[t], n) for t, n in Counter(found).items() if t in own)
                bags.append(np.array(counts, "<u4").tobytes())
            hashes = np.frombuffer(b"".join(map(xxh3_128_digest, bags)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary()),
                 pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs; each task sends its non-zero counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")[::2]
            totals += np.bincount(found, minlength=size)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "df"])

    totals = np.zeros(size, np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        totals[row[0]] = row[1]
    return totals


class Best:
    """The best rows ``item, score, first, ...`` of every item: by score, then by smallest first member."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.rows = np.empty((0, 6), np.int64)
        self.floor = np.zeros(items)  # what a class must reach to be among an item's best so far

    def add(self, rows: np.ndarray) -> None:
        self.rows = np.concatenate([self.rows, rows])
        if len(self.rows) > HELD_PAIRS:
            self.trim()

    def trim(self) -> np.ndarray:
        rows = self.rows[np.lexsort((self.rows[:, 2], -self.rows[:, 1], self.rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        last = rows[place == self.top - 1]
        self.floor[last[:, 0]] = last[:, 1]
        self.rows = rows[place < self.top]
        return self.rows


def score_classes(classes: DataFrame, weights: np.ndarray, has_term: np.ndarray, top: int) -> DataFrame:
    """``item, score, first, high, low, m``: each task's ``top`` classes for every item.

    ``classes`` has ``bag, high, low, m, first``. A term adds its weight times
    (1000000000 tf) div (1000 tf + 20 m), all in whole numbers. These stay
    below 2^53, so the matrix product in doubles is exact.
    """
    shared = classes.sparkSession.sparkContext.broadcast((weights, has_term))
    schema = "item int, score long, first long, high long, low long, m long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, items = shared.value
        best = Best(items.shape[1], top)
        for batch in batches:
            numbers = np.stack([batch.column(c).to_numpy() for c in ("first", "high", "low", "m")], axis=1)
            for lo in range(0, batch.num_rows, CLASS_ROWS):
                bags = batch.column("bag").slice(lo, CLASS_ROWS).to_pylist()
                own = numbers[lo:lo + len(bags)]
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                term, tf = np.frombuffer(b"".join(bags), "<u4").astype(np.int64).reshape(-1, 2).T
                parts = np.zeros((len(bags), len(weight)))
                parts[row, term] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * own[row, 3]))
                scores = parts @ items
                at, item = np.nonzero((scores > 0) & (scores >= best.floor))
                best.add(np.column_stack([item, scores[at, item].astype(np.int64), own[at]]))
        rows = best.trim()
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0].astype(np.int32)), *map(pa.array, rows[:, 1:].T.copy())],
                                         names=["item", "score", "first", "high", "low", "m"])

    return classes.select("bag", "high", "low", "m", "first").mapInArrow(score, schema)


def _search(docs: DataFrame, block: dict, top: int, id_col: str, text_col: str) -> DataFrame:
    vocabulary = sorted(set().union(*block.values()))
    bags = cut_lineage(term_bags(docs, vocabulary, id_col, text_col))
    totals = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    count, length = totals["documents"], totals["terms"] or 1
    df = document_frequencies(bags, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * df + 1)))
    numbers = {t: i for i, t in enumerate(vocabulary)}
    has_term = np.zeros((len(vocabulary), len(block)))
    for i, own in enumerate(block.values()):
        has_term[[numbers[t] for t in own], i] = 1

    # In decimals, as length times count may pass 64 bits on a very large corpus.
    m = F.expr(f"50 + CAST(n AS DECIMAL(18, 0)) * CAST({50 * count} AS DECIMAL(20, 0)) div CAST({length} AS DECIMAL(20, 0))")
    scored = bags.where((F.length("bag") > 0) & F.col("doc_id").isNotNull()).withColumn("m", m)
    # Grouping by the bag itself verifies what the hash brings together.
    classes = scored.groupBy("high", "low", "m", "bag").agg(F.min("doc_id").alias("first"))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = cut_lineage(score_classes(classes, weights, has_term, top)
                       .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top).drop("place"))
    chosen = ["first", "high", "low", "m"]
    of_class = Window.partitionBy("high", "low", "m", "bag").orderBy("doc_id")
    members = (scored.join(best.select("high", "low", "m").distinct(), ["high", "low", "m"], "left_semi")
               .withColumn("place", F.row_number().over(of_class)).withColumn("first", F.first("doc_id").over(of_class))
               .where(F.col("place") <= top).select(*chosen, "doc_id"))
    final = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.select("item", "score", *chosen).join(members, chosen)
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
            .select("item", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for every item by the weights of the terms they share.

    Returns ``item_id, rank, doc_id, score``. Rare terms weigh more; repeated
    ones and long documents count for less. Equal scores are ranked by
    ascending id, which must be an integer. Null texts have no terms and match
    nothing; documents without an id count towards the weights but are not
    found; rows of items that share an id are one item; other columns are
    ignored; empty tables give an empty result. Items are a stated set of
    queries, read by the driver and searched for in blocks.
    """
    spark = docs.sparkSession
    schema = StructType([items.schema[item_col], StructField("item", IntegerType())])
    found = []
    for block in item_blocks(items, item_col, item_text_col):
        if any(block.values()):
            names = spark.createDataFrame(list(zip(block, range(len(block)))), schema)
            found.append(_search(docs, block, top, id_col, text_col).join(F.broadcast(names), "item")
                         .select(F.col(item_col).alias("item_id"), "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
