"""Group the spelling variants of words: pairs that differ by a single edit.

Words are compared densely. They lie as rows in padded matrices of code
points, and whole blocks are compared with each other one column at a time.
Two words are one edit apart if their common beginning and common end
together reach the longer one's length less one. Only words that share their
first or their last half are put in one bucket, as a single edit leaves one of
the halves alone; large buckets are split into tiles for separate tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.runtime import cut_lineage

# Runs of A-Z, a-z and U+00C0 to U+00FF, the Latin letters of one accent, as UTF-8 in lower case.
WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10       # a form is this many times as frequent as its variants

COUNTED_WORDS = 500_000
TILE_WORDS = 4096     # words of a bucket in one block; a tile compares two blocks
BLOCK_ROWS = 256
GATHERED_ROWS = 2048  # neighbouring small buckets are compared together


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                respell: Callable[[object, bytes], bytes] | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n``: every word of ``least_letters`` or more in lower case (A-Z only) and its occurrences.

    ``respell(doc_id, word)`` may change a document's words (as UTF-8) before they are
    counted, but not make them longer. Null texts have no words. Each task
    adds up its own words before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in totals], pa.string()),
                                               pa.array(list(totals.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = [w for w in WORD.findall((text.as_py() or "").encode().lower()) if len(w) >= least_letters]
                if respell is None:
                    totals.update(words)
                else:
                    own = doc_id.as_py()
                    for word, n in Counter(words).items():
                        totals[respell(own, word)] += n
                if len(totals) >= COUNTED_WORDS:
                    yield counted()
                    totals.clear()
        yield counted()

    return (docs.select(id_col, text_col).mapInArrow(count, "word string, n long")
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")))


def _buckets(words: DataFrame) -> DataFrame:
    """``least, bucket, side, low, high, block, word, n``: each word in the tiles it is compared in.

    A pair belongs to the buckets of its shorter word's length, ``least``.
    """
    least = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least")
    half = F.floor(F.col("least") / 2).cast("int")
    halves = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(1).alias("side"), F.right("word", F.col("least") - half).alias("half")))).alias("h")
    keyed = words.select("word", "n", least).select("least", halves, "word", "n").select("least", "h.*", "word", "n")
    key = ["least", "side", "half"]
    large = (keyed.groupBy(*key).agg(F.ceil(F.count("*") / TILE_WORDS).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (keyed.join(large, key, "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return placed.select(
        "least", F.concat_ws(" ", "side", "half", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
        "side", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` and every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32 if a.shape[1] > 250 else np.uint8)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y[None, :]
        length += same
        if not same.any():
            break
    return length


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, words as rows of code points, the same backwards); what is left of a row is 0."""
    rows, back = (np.array(w) for w in (words, [w[::-1] for w in words]))
    points, backwards = (w.view(np.uint32).reshape(len(words), -1) for w in (rows, back))
    if points.max() < 256:
        points, backwards = points.astype(np.uint8), backwards.astype(np.uint8)
    return np.array([len(w) for w in words]), points, backwards


def near_pairs(words: list[str], bucket: np.ndarray, side: np.ndarray, apart: np.ndarray, block: np.ndarray,
               least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``i, j`` of words one edit apart within a bucket, whose shorter length is ``least``.

    ``bucket`` numbers the rows' buckets in ascending order. Pairs that share
    the first half are left to the buckets of first halves (``side`` 0). Where
    ``apart`` is set, only words of different blocks are compared.
    """
    lengths, points, backwards = _matrices(words)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for lo in range(0, len(words), BLOCK_ROWS):
        a = slice(lo, lo + BLOCK_ROWS)
        for other in range(lo, len(words), BLOCK_ROWS):
            b = slice(other, other + BLOCK_ROWS)
            if bucket[b][0] > bucket[a][-1]:
                break
            if min(lengths[a].min(), lengths[b].min()) > least:
                continue
            start = _common(points[a], points[b])
            start = np.minimum(start, np.minimum(lengths[a][:, None], lengths[b][None, :]))
            end = np.minimum(_common(backwards[a], backwards[b]), np.minimum(lengths[a][:, None], lengths[b][None, :]))
            longer = np.maximum(lengths[a][:, None], lengths[b][None, :])
            near = (start.astype(np.int64) + end >= longer - 1) & (bucket[a][:, None] == bucket[b][None, :])
            near &= np.minimum(lengths[a][:, None], lengths[b][None, :]) == least
            near &= (side[a][:, None] == 0) | (start < least // 2)
            near &= ~apart[a][:, None] | (block[a][:, None] != block[b][None, :])
            i, j = np.nonzero(near)
            i, j = i + lo, j + other
            found.append((i[i < j], j[i < j]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _summaries(rows: pa.Table) -> pa.RecordBatch:
    """``word, n_near, form_n, form`` of the words with near ones among ``rows``, which have one ``least``."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    key = rows.column("bucket").combine_chunks().dictionary_encode().indices.to_numpy()
    low, high, side, block = (rows.column(c).to_numpy() for c in ("low", "high", "side", "block"))
    i, j = near_pairs(words, key, side, low != high, block, rows.column("least")[0].as_py())
    word, near = np.concatenate([i, j]), np.concatenate([j, i])
    by_text = np.argsort(np.argsort(np.array(words)))  # code-point order
    order = np.lexsort((by_text[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    counts = np.diff(np.append(first, len(word)))
    return pa.RecordBatch.from_arrays(
        [pa.array([words[k] for k in word[first]], pa.string()), pa.array(counts, pa.int64()),
         pa.array(n[near[first]], pa.int64()), pa.array([words[k] for k in near[first]], pa.string())],
        names=["word", "n_near", "form_n", "form"])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition, sorted by ``least`` and ``bucket``, a few whole buckets of one ``least`` at a time."""
    rest = None
    for batch in batches:
        own = pa.Table.from_batches([batch])
        rows = (own if rest is None else pa.concat_tables([rest, own])).combine_chunks()
        least = rows.column("least").to_numpy()
        bucket = rows.column("bucket").combine_chunks().dictionary_encode().indices.to_numpy()
        start = 0
        for turn in (np.flatnonzero((np.diff(least) != 0) | (np.diff(bucket) != 0)) + 1).tolist():
            if turn - start >= GATHERED_ROWS or least[turn] != least[turn - 1]:
                yield rows.slice(start, turn - start)
                start = turn
        rest = rows.slice(start)
    if rest:
        yield rest


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_summaries, _whole_buckets(batches))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word on each chain of forms. Every round doubles the steps taken."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word with its near words' number, its form, and the root that its forms lead to.

    ``words`` holds distinct words of two letters or more (``word``) and how
    often they occur (``n``); a null word is left out. Near words differ by
    one letter inserted, deleted or replaced. The most frequent one, the first
    in code-point order among equals, is the word's form if it occurs
    ``ratio`` times as often; a word without a form is its own root. Returns
    ``word, form, root, n, n_near, form_n``. An empty table gives an empty result.
    """
    words = cut_lineage(words.where("word IS NOT NULL").select("word", "n"))
    near = (_buckets(words).repartition("least", "bucket").sortWithinPartitions("least", "bucket", "word")
            .mapInArrow(_compare, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct(-F.col("form_n"), F.col("form"))).alias("best")))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    judged = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")))
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
