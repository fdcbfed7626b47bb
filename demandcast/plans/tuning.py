"""Time-ordered cross-validated search over boosted-tree settings.

Training rows get global positions in time order (see
``operators.positions``); fold i tests one block of positions and trains on
every earlier position, never a later one. The models of all candidates and
folds grow together (see ``plans.joint_boosting``), so the number of passes
over the data does not depend on how many there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from demandcast.operators.positions import fold_bounds, with_positions
from demandcast.plans.joint_boosting import fold_errors
from demandcast.plans.model import gbt_params

# Default search: leaves per tree crossed with minimum rows per leaf, leaves first.
PIPELINE_GRID = tuple(
    {"num_leaves": float(leaves), "min_data_in_leaf": float(rows)}
    for leaves, rows in product((31, 64, 127), (30, 50, 100, 300, 400)))

# The exploratory search, in its nesting order: trees, learning rate, depth,
# leaves, L2 leaf penalty, minimum rows per leaf (64 candidates).
NOTEBOOK_GRID = tuple(
    {"n_estimators": float(n), "learning_rate": lr, "max_depth": float(d),
     "num_leaves": float(leaves), "reg_lambda": l2, "min_child_samples": float(rows)}
    for n, lr, d, leaves, l2, rows in product((500, 1000), (0.01, 0.05), (10, 15), (31, 64),
                                              (0.1, 0.5), (20, 50)))

# The part of the exploratory search that the tree learner honours, at a size
# one machine can run: learning rate, leaves, minimum rows per leaf.
PENALTY_FREE_GRID = tuple(
    {"n_estimators": 100.0, "learning_rate": lr, "num_leaves": float(leaves), "min_child_samples": float(rows)}
    for lr, leaves, rows in product((0.05, 0.1), (31, 64), (20, 50)))


@dataclass
class SearchResult:
    scores: DataFrame
    best: dict
    best_index: int
    n_rows: int


def _fold_score(errors, scoring: str) -> float | None:
    """The score of a fold from its :func:`fold_errors`; R² is undefined below two rows."""
    n, absolute, squared, total, squares = map(float, errors)
    if scoring == "mae":
        return absolute / n
    spread = squares - total ** 2 / n
    if n < 2:
        return None
    if spread <= 1e-12 * squares:  # all labels are equal
        return 1.0 if squared == 0 else 0.0
    return 1 - squared / spread


def grid_search(train: DataFrame, grid, order, n_folds: int = 5, scoring: str = "mae") -> SearchResult:
    """Score every candidate on every expanding time-ordered fold.

    ``train`` holds ``features`` and ``label`` plus the ``order`` columns.
    ``scoring`` "mae" picks the lowest mean, "r2" the highest; ties go to the
    lower candidate number. Settings the learner cannot honour fail before
    any fit starts.
    """
    grid = [dict(s) for s in grid]
    if not grid:
        raise ValueError("empty grid")
    if scoring not in ("mae", "r2"):
        raise ValueError(f"unknown scoring {scoring!r}")
    params = [gbt_params(s) for s in grid]
    spark = train.sparkSession
    ranked = with_positions(train.select(*order, "features", "label"), order)
    n = ranked.count()
    if n // (n_folds + 1) == 0:
        raise ValueError(f"{n} training rows are too few for {n_folds} folds")
    data = ranked.select("position", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    per = {}
    try:
        for bins in sorted({p["maxBins"] for p in params}):
            own = [ci for ci, p in enumerate(params) if p["maxBins"] == bins]
            errors = fold_errors(data, fold_bounds(n, n_folds), [params[ci] for ci in own])
            per |= {ci: [_fold_score(fold[i], scoring) for fold in errors] for i, ci in enumerate(own)}
    finally:
        data.unpersist()
    means = {}
    for ci, scores in per.items():
        ok = [s for s in scores if s is not None and not math.isnan(s)]
        means[ci] = sum(ok) / len(ok) if len(ok) == len(scores) else None
    valid = [ci for ci in means if means[ci] is not None]
    if not valid:
        raise ValueError("no candidate produced a score on every fold")
    if scoring == "mae":
        best = min(valid, key=lambda c: (means[c], c))
    else:
        best = max(valid, key=lambda c: (means[c], -c))
    rows = [(ci, {k: float(v) for k, v in grid[ci].items()}, per[ci], means[ci], ci == best)
            for ci in range(len(grid))]
    scores = spark.createDataFrame(
        rows, "candidate int, settings map<string,double>, fold_scores array<double>, "
              "mean_score double, chosen boolean")
    return SearchResult(scores=scores, best=grid[best], best_index=best, n_rows=n)
