"""Cross-validate many boosted-tree settings with one pass over the rows per tree level.

A search fits one model per setting and fold. Fitted one by one, each of them
reads the data once per level of each of its trees. Here all of them grow side
by side: a pass sums the residuals of every open node of every model into
histograms, these are added up across tasks, and the best split of each node is
chosen where its histogram ends up. Only chosen splits reach the driver. The
trees follow MLlib's rules (squared loss, variance gain, bins from a bounded
sample), so a score says how MLlib's own fit with these settings would do.

The state that passes from tree to tree is one prediction per row and model.
It is plain numpy, hence an RDD; no row ever leaves its partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.runtime import shared_dir

BIN_SAMPLE_ROWS = 10_000    # training rows that the bins of a fold are taken from, about
ROWS_PER_PARTITION = 200_000  # at most; fewer if the cluster has cores to spare
LEAST_ROWS = 15_000         # for which another partition is worth the histograms that it adds
BLOCK_ROWS = 50_000
CHECKPOINT_EVERY = 20       # trees


class Block(NamedTuple):
    """Some rows of one fold, the ``training`` ones first: binned features, labels, each model's predictions."""

    fold: int
    bins: np.ndarray
    label: np.ndarray
    training: int
    predicted: np.ndarray


class Trees:
    """The current tree of every model of a fold; a node that is not split is its own left child."""

    def __init__(self, models: int, depth: int):
        nodes = 2 ** (depth + 1) - 1
        self.left = np.tile(np.arange(nodes), (models, 1))
        self.feature = np.zeros((models, nodes), np.int64)
        self.cut = np.full((models, nodes), np.iinfo(np.uint16).max, np.uint16)  # no bin is above it
        self.value = np.zeros((models, nodes))

    def split(self, model: int, node: int, feature: int, cut: int) -> tuple[int, int]:
        """Send rows with a bin above ``cut`` to the right; return both children."""
        self.left[model, node], self.feature[model, node], self.cut[model, node] = 2 * node + 1, feature, cut
        return 2 * node + 1, 2 * node + 2

    def nodes(self, model: int, bins: np.ndarray) -> np.ndarray:
        """The node that each row has reached in a model's tree."""
        left, feature, cut = self.left[model], self.feature[model], self.cut[model]
        flat, row = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        node = np.zeros(len(bins), np.int64)
        deepest = np.flatnonzero(left != np.arange(len(left))).max(initial=-1)
        for _ in range(int(deepest + 1).bit_length()):
            node = left[node] + (flat[row + feature[node]] > cut[node])
        return node


def _thresholds(sample: np.ndarray, bins: int) -> list[np.ndarray]:
    """Where each feature is cut: between all its values, or at quantiles if it has more than ``bins``."""
    cuts = []
    for column in sample.T:
        values = np.unique(column)
        if len(values) > bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="lower"))
        cuts.append((values[1:] + values[:-1]) / 2)
    return cuts


def sampling_step(n: int) -> int:
    """One of how many of ``n`` rows is sampled: about ``BIN_SAMPLE_ROWS`` in all, every row of a small table."""
    return max(1, n // BIN_SAMPLE_ROWS)


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of ``size``, as every part costs a histogram of its own."""
    held, n = [], 0
    for batch in batches:
        for lo in range(0, batch.num_rows, size):
            piece = batch.slice(lo, size)
            if n + piece.num_rows > size:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, n = [], 0
            held.append(piece)
            n += piece.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _blocks(data: DataFrame, bounds: list[tuple[int, int]], bins: int, models: int) -> tuple[RDD, list[list[int]]]:
    """(the rows of every fold, binned by what its training rows look like; each feature's number of bins by fold)."""
    rows = data.select("position", "label", vector_to_array("features").alias("features"))
    n = bounds[-1][1]
    sampled = F.pmod(F.xxhash64("position"), F.lit(sampling_step(n))) == 0
    sample = rows.where(sampled).select("position", "features").collect()
    at = np.array([r["position"] for r in sample])
    values = np.array([r["features"] for r in sample], np.float64)
    cuts = [_thresholds(values[at < start], bins) for start, _ in bounds]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, BLOCK_ROWS):
            position, label = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            features = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(position), -1)
            for fold, (start, end) in enumerate(bounds):
                own = position < end
                if not own.any():
                    continue
                own = np.concatenate([np.flatnonzero(position < start), np.flatnonzero(own & (position >= start))])
                binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts[fold], features[own].T)], axis=1)
                yield pa.RecordBatch.from_pydict({
                    "fold": pa.array([fold], pa.int32()), "bins": [binned.astype(np.uint16).tobytes()],
                    "label": [label[own].astype(np.float64).tobytes()],
                    "training": pa.array([(position < start).sum()], pa.int32())})

    def unpack(row) -> Block:
        label = np.frombuffer(row["label"])
        return Block(row["fold"], np.frombuffer(row["bins"], np.uint16).reshape(len(label), -1), label,
                     row["training"], np.zeros((models, len(label))))

    cores = data.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(n / ROWS_PER_PARTITION), min(cores, n // LEAST_ROWS))
    packed = rows.repartition(parts, "position").mapInArrow(pack, "fold int, bins binary, label binary, training int")
    return packed.rdd.map(unpack), [[len(c) + 1 for c in own] for own in cuts]


def _histograms(block: Block, trees: Trees, slots: np.ndarray, first: bool, widths: list[int]) -> Iterator[tuple]:
    """((fold, model), rows and residual sums by open node and bin, one feature's bins after the other's).

    ``slots`` numbers the open nodes of each model in order; others have -1.
    """
    binned, label = block.bins[:block.training], block.label[:block.training]
    columns, ends, bins = binned.T.astype(np.int64, order="C"), np.cumsum(widths), max(widths)
    for m in np.flatnonzero((slots >= 0).any(axis=1)):
        count = int(slots[m].max()) + 1
        # Rows of closed nodes are added up behind the others and left out.
        start = np.where(slots[m] < 0, count, slots[m]).astype(np.int64)[trees.nodes(m, binned)] * bins
        target = label if first else 2 * (label - block.predicted[m, :block.training])
        sums = np.empty((count, 2, ends[-1]))
        for column, width, end in zip(columns, widths, ends):
            key = start + column
            for i, weights in enumerate((None, target)):
                by_node = np.bincount(key, weights, (count + 1) * bins).reshape(-1, bins)
                sums[:, i, end - width:end] = by_node[:count, :width]
        yield (block.fold, int(m)), sums


def _added(histograms: Iterator[tuple]) -> Iterator[tuple]:
    """One histogram per model for all that a partition holds."""
    sums = {}
    for key, own in histograms:
        sums[key] = sums[key] + own if key in sums else own
    return iter(sums.items())


def _best_splits(sums: np.ndarray, widths: list[int], least: int) -> list[tuple]:
    """For each node its mean and, if a split gains, (feature, cut, rows and mean left, rows and mean right)."""
    apart = np.zeros((2, len(sums), len(widths), max(widths)))
    for f, (width, end) in enumerate(zip(widths, np.cumsum(widths))):
        apart[:, :, f, :width] = sums[:, :, end - width:end].swapaxes(0, 1)
    rows, total = apart
    n, s = (x[:, 0].sum(axis=1)[:, None, None] for x in (rows, total))
    left, left_sum = rows.cumsum(axis=2), total.cumsum(axis=2)
    fits = (left >= max(1, least)) & (n - left >= max(1, least))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left_sum ** 2 / left + (s - left_sum) ** 2 / (n - left) - s ** 2 / n) / n
    # Rounded, so that sums added up in another order choose alike.
    gain = np.where(fits, gain, 0).astype(np.float32).reshape(len(sums), -1)
    out = []
    for i, best in enumerate(gain.argmax(axis=1)):
        f, cut = divmod(int(best), max(widths))
        (n_i,), (s_i,), a, b = n[i, 0], s[i, 0], left[i, f, cut], left_sum[i, f, cut]
        split = (f, cut, a, b / a, n_i - a, (s_i - b) / (n_i - a)) if gain[i, best] > 1e-12 else None
        out.append((s_i / n_i if n_i else 0.0, split))
    return out


def _grow(state: RDD, widths: list[list[int]], params: list[dict], growing: np.ndarray, first: bool) -> list[Trees]:
    """One more tree for every model that is ``growing`` (by fold and model)."""
    folds, deepest = len(widths), max(p["maxDepth"] for p in params)
    trees = [Trees(len(params), deepest) for _ in range(folds)]
    least = [p["minInstancesPerNode"] for p in params]
    opened = {(f, m): [0] for f, m in zip(*(i.tolist() for i in np.nonzero(growing)))}
    while opened:
        slots = np.full((folds, len(params), 2 ** (deepest + 1) - 1), -1, np.int32)
        for (f, m), nodes in opened.items():
            slots[f, m, sorted(nodes)] = range(len(nodes))
        sums = state.filter(lambda b: slots[b.fold].max() >= 0).mapPartitions(
            lambda blocks: _added(h for b in blocks for h in _histograms(b, trees[b.fold], slots[b.fold], first,
                                                                         widths[b.fold])))
        if state.getNumPartitions() > 1:
            sums = sums.partitionBy(min(state.getNumPartitions(), folds * len(params)),
                                    lambda key: key[0] * len(params) + key[1]).mapPartitions(_added)
        found = sums.map(lambda kv: (kv[0], _best_splits(kv[1], widths[kv[0][0]], least[kv[0][1]]))).collect()
        following = {}
        for (f, m), splits in found:
            tree = trees[f]
            for node, (mean, split) in zip(sorted(opened[f, m]), splits):
                tree.value[m, node] = mean
                if split is None:
                    continue
                for child, (n, value) in zip(tree.split(m, node, *split[:2]), (split[2:4], split[4:])):
                    tree.value[m, child] = value
                    if n >= 2 * least[m] and child < 2 ** params[m]["maxDepth"] - 1:
                        following.setdefault((f, m), []).append(child)
        opened = following
    return trees


def _add_trees(block: Block, all_trees: list[Trees], steps: np.ndarray) -> Block:
    trees, predicted = all_trees[block.fold], block.predicted.copy()
    for m in np.flatnonzero(steps[block.fold]):
        predicted[m] += steps[block.fold, m] * trees.value[m][trees.nodes(m, block.bins)]
    return block._replace(predicted=predicted)


def _errors(block: Block) -> tuple[int, np.ndarray]:
    """Per model of the fold: test rows, absolute and squared error, sum of labels and of their squares."""
    label = block.label[block.training:]
    error = label - block.predicted[:, block.training:]
    same = np.ones(len(error))
    return block.fold, np.stack([len(label) * same, np.abs(error).sum(axis=1), (error ** 2).sum(axis=1),
                                 label.sum() * same, (label ** 2).sum() * same], axis=1)


def fold_errors(data: DataFrame, bounds: list[tuple[int, int]], params: list[dict]) -> np.ndarray:
    """Test errors by fold and model: rows, sum of absolute and of squared errors, of labels and their squares.

    ``data`` has ``position``, ``label`` and the vector ``features``, without
    nulls. Fold ``(start, end)`` trains on positions below ``start`` and tests
    on the rest below ``end``. ``params`` are MLlib's names and values; all
    models must have the same ``maxBins``.
    """
    shared_dir(data.sparkSession)
    folds, bins = len(bounds), params[0]["maxBins"]
    state, widths = _blocks(data, bounds, bins, len(params))
    state.persist(StorageLevel.MEMORY_AND_DISK)
    stored = [state]
    growing = np.ones((folds, len(params)), bool)
    for t in range(max(p["maxIter"] for p in params)):
        growing &= np.array([t < p["maxIter"] for p in params])
        if not growing.any():
            break
        trees = _grow(state, widths, params, growing, t == 0)
        steps = growing * np.array([1.0 if t == 0 else p["stepSize"] for p in params])
        # Broadcast, as every later job carries the steps since the last checkpoint: one small tree per model.
        added = data.sparkSession.sparkContext.broadcast((trees, steps))
        state = state.map(lambda b, added=added: _add_trees(b, *added.value)).persist(StorageLevel.MEMORY_AND_DISK)
        stored.append(state)
        if (t + 1) % CHECKPOINT_EVERY == 0:
            state.checkpoint()
        # The state before the last is no longer read once its successor is stored.
        if len(stored) > 2:
            stored.pop(0).unpersist()
        # A model that found no split has constant residuals of mean zero and will find none later.
        growing &= np.array([tree.left[:, 0] > 0 for tree in trees])
    errors = dict(state.map(_errors).reduceByKey(np.add).collect())
    for s in stored:
        s.unpersist()
    return np.stack([errors[f] for f in range(folds)])
