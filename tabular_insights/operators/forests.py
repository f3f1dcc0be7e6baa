"""Many small forests over one table, such as repeated fits that show how steady a model is.

Every fit learns from its own share of the rows. Fits are spread over the cluster, and each
reads its rows as a stream, once per level of its trees, so that neither rows nor counts of
one fit have to be brought together from several places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cached
from .features import in_training
from .paired import split_points

# Rows that a task looks at together.
ROWS_AT_ONCE = 100_000

# How often a tree draws a row, for each of 65,536 equally likely numbers: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), (np.arange(65536) + 0.5) / 65536).astype(np.int8)


class Trees:
    """Binary classification trees of one fit: a single tree on all rows, then a forest whose
    trees draw rows with replacement.

    Node ``k`` has the children ``2k + 1`` and ``2k + 2``. A row goes to the second one if its
    bin of the node's feature is above ``cut``. Leaves send all rows to the first.
    """

    def __init__(self, seed: int, trees: int, depth: int, bins: int):
        self.depth, self.bins = depth, bins
        self.feature = np.zeros((trees + 1, 2**depth - 1), np.int16)
        self.cut = np.full(self.feature.shape, bins, np.int16)
        self.chance = np.zeros((trees + 1, 2 ** (depth + 1) - 1))
        self.factor = np.random.default_rng(seed).integers(0, 2**63, trees + 1, np.uint64) * np.uint64(2) + np.uint64(1)

    def draws(self, tree: int, row_hash: np.ndarray) -> np.ndarray:
        """How often ``tree`` draws each row; this depends on the row alone and not on its place."""
        return DRAWS[(row_hash * self.factor[tree]) >> np.uint64(48)] if tree else np.ones(len(row_hash), np.int8)

    def nodes(self, tree: int, binned: np.ndarray, level: int) -> np.ndarray:
        """The node of ``level`` that each row reaches."""
        node, flat, wide = np.zeros(len(binned), np.int64), binned.ravel(), binned.shape[1]
        starts = np.arange(len(binned)) * wide
        for _ in range(level):
            node = 2 * node + 1 + (flat[starts + self.feature[tree][node]] > self.cut[tree][node])
        return node

    def count(self, level: int, label: np.ndarray, row_hash: np.ndarray, binned: np.ndarray) -> np.ndarray:
        """Rows by tree, node of ``level``, feature, label and bin."""
        width, wide = 2**level, binned.shape[1]
        found = np.empty((len(self.cut), width, wide, 2, self.bins))
        cells = [binned[:, k] + self.bins * label for k in range(wide)]
        for tree, counts in enumerate(found):
            drawn = self.draws(tree, row_hash)
            start = (self.nodes(tree, binned, level) - (width - 1)) * (2 * self.bins)
            for k, cell in enumerate(cells):
                counts[:, k] = np.bincount(start + cell, drawn, 2 * self.bins * width).reshape(width, 2, self.bins)
        return found

    def split(self, level: int, counts: np.ndarray) -> None:
        """Split the nodes of ``level`` where that lowers the Gini impurity most."""
        first, width = 2**level - 1, 2**level
        for tree, own in enumerate(counts):
            late, below = own[:, :, 1].cumsum(2), (own[:, :, 0] + own[:, :, 1]).cumsum(2)
            all_late, rows = late[:, :1, -1:], below[:, :1, -1:]
            late, below = late[:, :, :-1], below[:, :, :-1]

            def pure(late: np.ndarray, rows: np.ndarray) -> np.ndarray:
                """Minus half the Gini impurity times the number of rows."""
                return late * (late - rows) / np.maximum(rows, 1)

            after = (pure(late, below) + pure(all_late - late, rows - below)).reshape(width, -1)
            best, at = after.argmax(1), np.arange(width)
            all_late, rows = all_late.ravel(), rows.ravel()
            splits = after[at, best] - pure(all_late, rows) > 1e-9 * np.maximum(rows, 1)
            feature, cut = np.divmod(best, self.bins - 1)
            self.feature[tree, first : first + width] = feature
            self.cut[tree, first : first + width] = np.where(splits, cut, self.bins)
            left = [np.where(splits, side[at, feature, cut], whole) for side, whole in ((late, all_late), (below, rows))]
            for side, (ones, n) in enumerate((left, (all_late - left[0], rows - left[1]))):
                self.chance[tree, 2 * first + 1 + side : 2 * (first + width) + 1 : 2] = ones / np.maximum(n, 1)

    def predict(self, binned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Labels by the single tree and by the mean chance of the forest."""
        chances = (self.chance[tree][self.nodes(tree, binned, self.depth)] for tree in range(len(self.cut)))
        single = next(chances) > 0.5
        return single, sum(chances, np.zeros(len(binned))) > 0.5 * (len(self.cut) - 1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in larger pieces."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _numbers(rows: pa.Table, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, hashes and bins of rows."""
    binned = np.column_stack([rows[c].to_numpy() for c in features])
    return rows["label"].to_numpy().astype(np.int64), rows["row_hash"].to_numpy().view(np.uint64), binned


def repeated_accuracy(df: DataFrame, features: Sequence[str], keys: Sequence[str], runs: int, train: float, trees: int, depth: int, bins: int) -> list[tuple[int, float | None, float | None]]:
    """Percent correct of a tree and of a forest on the test rows of runs ``1..runs``.

    Run ``r`` splits the rows by ``keys`` with seed ``r``, which also seeds both fits. Labels
    are 0 or 1, and every tree may use all features at each split. All runs share the bins of
    the features. Accuracies are None for a run without test rows.
    """
    names = list(features)
    points = split_points(df, names, bins)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(np.searchsorted(points[c], batch[c].to_numpy(zero_copy_only=False)).astype(np.int16)) for c in names]
            yield pa.RecordBatch.from_arrays([batch["label"], batch["row_hash"], batch["learns"], *found], ["label", "row_hash", "learns", *names])

    ready = df.select(
        F.col("label").cast("short").alias("label"), F.xxhash64(*keys, "label", *names).alias("row_hash"),
        F.array(*[in_training(train, keys, run) for run in range(1, runs + 1)]).alias("learns"), *[F.col(c).cast("double").alias(c) for c in names],
    )
    schema = "label short, row_hash long, learns array<boolean>, " + ", ".join(f"`{c}` short" for c in names)
    fits = {run: Trees(run, trees, depth, bins) for run in range(1, runs + 1)}
    with cached(ready.mapInArrow(to_bins, schema)) as rows:
        learning = rows.select(F.posexplode("learns").alias("run", "learns"), "label", "row_hash", *names).where("learns")
        learning = learning.select((F.col("run") + 1).alias("run"), "label", "row_hash", *names).repartitionByRange(runs, "run")
        with cached(learning) as learned:
            for level in range(depth):
                _grow(learned, names, fits, level)
        # Every task walks through all trees, so a few large tasks are better than many small ones.
        return _judge(rows.coalesce(df.sparkSession.sparkContext.defaultParallelism), names, fits)


def _grow(learned: DataFrame, names: list[str], fits: dict[int, Trees], level: int) -> None:
    """Split the nodes of ``level`` in all fits."""

    def splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for rows in _chunks(batches):
            run_of = rows["run"].to_numpy()
            numbers = _numbers(rows, names)
            for run in np.unique(run_of).tolist():
                found = fits[run].count(level, *[x[run_of == run] for x in numbers])
                counts[run] = counts[run] + found if run in counts else found
        for run, found in counts.items():
            fit = fits[run]
            fit.split(level, found)
            values = [pa.array([x.tobytes()], pa.binary()) for x in (fit.feature, fit.cut, fit.chance)]
            yield pa.RecordBatch.from_arrays([pa.array([run], pa.int32()), *values], ["run", "feature", "cut", "chance"])

    for row in learned.mapInArrow(splits, "run int, feature binary, cut binary, chance binary").collect():
        fit = fits[row["run"]]
        for name in ("feature", "cut", "chance"):
            old = getattr(fit, name)
            setattr(fit, name, np.frombuffer(row[name], old.dtype).reshape(old.shape).copy())


def _judge(rows: DataFrame, names: list[str], fits: dict[int, Trees]) -> list[tuple[int, float | None, float | None]]:
    """Percent correct of the tree and the forest of each fit on the rows it did not learn from."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(fits), 3), np.int64)
        for piece in _chunks(batches):
            label, _, binned = _numbers(piece, names)
            learns = piece["learns"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)
            for k, fit in enumerate(fits.values()):
                test = ~learns[:, k]
                found[k] += [test.sum(), *[(guess == label[test]).sum() for guess in fit.predict(binned[test])]]
        yield pa.RecordBatch.from_arrays([pa.array(list(fits), pa.int32()), *map(pa.array, found.T)], ["run", "n", "tree", "forest"])

    counted = rows.mapInArrow(correct, "run int, n long, tree long, forest long").groupBy("run").agg(*[F.sum(c).alias(c) for c in ("n", "tree", "forest")])
    found = {r["run"]: r for r in counted.collect()}
    share = [(run, found.get(run)) for run in fits]
    return [(run, 100.0 * r["tree"] / r["n"], 100.0 * r["forest"] / r["n"]) if r and r["n"] else (run, None, None) for run, r in share]
