"""Exact k-nearest-neighbour estimates over labelled example tables.

A model is a table of labelled examples plus its feature order and ``k``.
Scoring compares rows with examples by unscaled Euclidean distance, in the
feature order given, with distance ties going to the smaller example id.

Two physical strategies give the same answer:

* **Broadcast** (model tables up to ``BROADCAST_LIMIT`` examples, the usual
  case): the examples are shipped once to every executor and scored in Arrow
  batches with NumPy. Only the feature columns travel to Python, the rows are
  not shuffled, and several models are scored in the same pass.
* **Cells** (larger model tables): examples are parted into cells of nearby ones, each
  with its bounding box. A row is first compared with the cell it falls into, then only
  with the cells whose box is nearer than the k-th example found there. Neither the
  examples nor the rows are ever held in one place.

Long lists of examples are searched by a tree of bounding boxes, which is grown once
for a broadcast model. A row is compared only with the leaves that can hold one of its
k nearest examples, so scoring time hardly grows with the model table.

Null features take the mean of that feature over the row's well, or 0.0 when
the well has no value; the mean is a grouped aggregate, stored and joined back
without moving the rows, so a large well is not funnelled through one task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.session import checkpointed, staged

BROADCAST_LIMIT = 1_000_000
CELL_EXAMPLES = 20_000  # of a model table that is too large to broadcast
MOST_CELLS = 1 << 16  # so that their bounding boxes take a few megabytes, whatever the table
SAMPLE_EXAMPLES = 100_000  # that decide where the cells are parted
CELL_ROWS = 100_000  # rows compared with a cell in one task
COMPARED_AT_ONCE = 4096
ROW_BATCH = 256
SCANNED_EXAMPLES = 1000  # more are searched by a tree
LEAF_EXAMPLES = 32
TREE_ROWS = 4096  # rows that go down a tree together
ROWS_WORTH_A_TREE = 200
FIRST_LEAVES = 6  # that a row visits before it looks which others are still near enough
MOST_VISITS = 1_000_000  # pairs of a row and a node that are held at once

# Scoring functions travel to the Python workers by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def impute_by_well(df: DataFrame, features: list[str], key: str = "well") -> DataFrame:
    """Null features take the well's mean of that feature, or 0.0 if it has none.

    ``df`` is read twice, so it should be stored.
    """
    means = staged(df.groupBy(key).agg(*[F.avg(c).alias(f"_mean_{c}") for c in features]), "well-means")
    filled = df.join(means, key, "left")
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mean_{c}"), F.lit(0.0)) for c in features}
    ).drop(*[f"_mean_{c}" for c in features])


def squared_distances(rows: np.ndarray, examples: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, summed feature by feature in the given order.

    The sum runs in feature order, (x1 - e1)^2 + (x2 - e2)^2 + ..., so equal
    inputs give bit-identical distances and ties are recognised exactly.
    """
    columns = np.ascontiguousarray(examples.T)
    out = np.zeros((rows.shape[0], examples.shape[0]))
    buf = np.empty_like(out)
    for j in range(rows.shape[1]):
        np.subtract(rows[:, j : j + 1], columns[j][None, :], out=buf)
        np.multiply(buf, buf, out=buf)
        np.add(out, buf, out=out)
    return out


def k_smallest(d: np.ndarray, k: int) -> np.ndarray:
    """Column positions of the k smallest values of each row, ordered by (value, position).

    Exact, with ties to the smaller position, in linear time per row. A plain
    partition is exact unless the k-th smallest value is tied across the cut;
    only such rows are redone, taking every value below the k-th smallest and
    then the leftmost values equal to it.
    """
    m = d.shape[1]
    if k >= m:
        return np.argsort(d, axis=1, kind="stable")
    part = np.argpartition(d, k - 1, axis=1)
    idx = part[:, :k]
    kth = np.take_along_axis(d, part[:, k - 1 : k], axis=1)
    tied = np.flatnonzero((d <= kth).sum(axis=1) > k)
    if tied.size:
        dt = d[tied]
        band = (dt >= kth[tied]).astype(np.int64) + (dt > kth[tied])
        idx = idx.copy()
        idx[tied] = np.argpartition(band * m + np.arange(m), k - 1, axis=1)[:, :k]
    order = np.lexsort((idx, np.take_along_axis(d, idx, axis=1)), axis=1)
    return np.take_along_axis(idx, order, axis=1)


def _scan(rows: np.ndarray, examples: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and squared distances of the k nearest examples, compared one stretch after the other."""
    best_d, best_i = np.empty((rows.shape[0], 0)), np.empty((rows.shape[0], 0), dtype=np.int64)
    for lo in range(0, examples.shape[0], COMPARED_AT_ONCE):
        d = squared_distances(rows, examples[lo : lo + COMPARED_AT_ONCE])
        idx = k_smallest(d, min(k, d.shape[1]))
        cand_d = np.concatenate([best_d, np.take_along_axis(d, idx, axis=1)], axis=1)
        cand_i = np.concatenate([best_i, idx + lo], axis=1)
        merged = np.lexsort((cand_i, cand_d), axis=1)[:, :k]
        best_d, best_i = np.take_along_axis(cand_d, merged, axis=1), np.take_along_axis(cand_i, merged, axis=1)
    return best_i, best_d


@dataclass(frozen=True)
class Tree:
    """Examples parted into ``2 ** depth`` leaves of nearby ones, with a bounding box around those below each node.

    A row visits only the leaves whose box is as near as its k-th nearest example so far, so
    its work hardly grows with the number of examples. The children of node i are 2i + 1 and
    2i + 2. Of examples with the same features only the k first can be neighbours; the others
    are left out. Leaves hold a feature's values as one matrix, short ones filled with infinity.
    """

    k: int
    depth: int
    axes: np.ndarray  # the feature by which each inner node is halved
    splits: np.ndarray  # the smallest value of it in the second half
    values: list[np.ndarray]  # of each feature, by leaf
    at: np.ndarray  # positions of the examples, by leaf
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def grown(examples: np.ndarray, k: int) -> Tree:
        by_value = np.lexsort(examples.T)
        starts = np.append(True, (np.diff(examples[by_value], axis=0) != 0).any(axis=1))
        copies = np.arange(len(by_value)) - np.maximum.accumulate(np.where(starts, np.arange(len(by_value)), 0))
        order = by_value[copies < k]
        n, depth = len(order), max(-(-len(order) // max(LEAF_EXAMPLES, 2 * k)) - 1, 0).bit_length()
        axes, splits = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
        for level in range(depth):
            for node in range(1 << level):
                start, middle, end = (node * n) >> level, ((2 * node + 1) * n) >> (level + 1), ((node + 1) * n) >> level
                points = examples[order[start:end]]
                axis = np.ptp(points, axis=0).argmax()
                halved = np.argpartition(points[:, axis], middle - start)
                order[start:end] = order[start:end][halved]
                axes[(1 << level) - 1 + node], splits[(1 << level) - 1 + node] = axis, points[halved[middle - start], axis]
        ends = (np.arange((1 << depth) + 1) * n) >> depth
        places = ends[:-1, None] + np.arange(np.diff(ends).max())
        filled = places < ends[1:, None]
        at = np.where(filled, order[np.minimum(places, n - 1)], len(examples))
        values = [np.append(column, np.inf)[at] for column in examples.T]
        low = [np.stack([v.min(axis=1) for v in values])]
        high = [np.stack([np.where(filled, v, -np.inf).max(axis=1) for v in values])]
        for _ in range(depth):
            low.insert(0, np.minimum(low[0][:, ::2], low[0][:, 1::2]))
            high.insert(0, np.maximum(high[0][:, ::2], high[0][:, 1::2]))
        return Tree(k, depth, axes, splits, values, at, np.concatenate(low, axis=1), np.concatenate(high, axis=1))

    def _gaps(self, columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of rows from boxes, summed in feature order: never above that of an example inside."""
        total = np.zeros(len(rows))
        for column, low, high in zip(columns, self.low, self.high):
            x = column[rows]
            gap = np.maximum(low[nodes] - x, x - high[nodes])
            np.maximum(gap, 0.0, out=gap)
            gap *= gap
            total += gap
        return total

    def _distances(self, columns: np.ndarray, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Squared distances of rows from all examples of a leaf, summed in feature order."""
        total = np.zeros((len(rows), self.at.shape[1]))
        for column, values in zip(columns, self.values):
            gap = values[leaves]
            gap -= column[rows, None]
            gap *= gap
            total += gap
        return total

    def _within(self, columns: np.ndarray, reach: np.ndarray, rows: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, squared distance, position) of the examples in the given leaves within reach of the row, row by row."""
        found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        for lo in range(0, len(rows), COMPARED_AT_ONCE):
            some, of = rows[lo : lo + COMPARED_AT_ONCE], leaves[lo : lo + COMPARED_AT_ONCE]
            distances = self._distances(columns, some, of)
            near = np.flatnonzero(distances <= reach[some, None])
            pair, place = np.divmod(near, distances.shape[1])
            found.append((some[pair], distances.ravel()[near], self.at[of[pair], place]))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and squared distances of the k nearest examples of each row, nearest first."""
        every, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[every, self.axes[nodes]] >= self.splits[nodes])
        # Rows of one region come together, for they visit the same leaves.
        order = np.argsort(nodes, kind="stable")
        at, d = self._nearest(points[order], nodes[order] - (1 << self.depth) + 1)
        back = np.argsort(order)
        return at[back], d[back]

    def _nearest(self, points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, given a leaf near each row."""
        columns, every = np.ascontiguousarray(points.T), np.arange(len(points))
        d = self._distances(columns, every, first)
        reach = np.partition(d, self.k - 1, axis=1)[:, self.k - 1]
        rows, nodes, gaps = every, np.zeros(len(points), np.int64), np.zeros(len(points))
        for _ in range(self.depth):
            if len(rows) > MOST_VISITS and len(points) > 1:  # far from all examples: fewer rows at once
                halves = [self._nearest(*half) for half in zip(np.array_split(points, 2), np.array_split(first, 2))]
                return tuple(np.concatenate(parts) for parts in zip(*halves))
            rows, nodes = np.repeat(rows, 2), (2 * nodes[:, None] + np.array([1, 2])).ravel()
            gaps = self._gaps(columns, rows, nodes)
            near = gaps <= reach[rows]
            rows, nodes, gaps = rows[near], nodes[near], gaps[near]
        leaves = nodes - (1 << self.depth) + 1
        # The nearest leaves first, for what they hold rules out most of the others.
        part = np.minimum(np.nan_to_num(gaps / np.maximum(reach[rows], 1e-300)), 1.0)
        order = np.argsort(rows + part / 2)
        rows, leaves, gaps = rows[order], leaves[order], gaps[order]
        early = np.arange(len(rows)) - np.searchsorted(rows, every)[rows] < FIRST_LEAVES
        row, d, at = self._within(columns, reach, rows[early], leaves[early])
        turn = np.arange(len(row)) - np.searchsorted(row, every)[row]
        by_row = np.full((len(points), max(turn.max(initial=0), self.k) + 1), np.inf)
        by_row[row, turn] = d
        reach = np.minimum(reach, np.partition(by_row, self.k - 1, axis=1)[:, self.k - 1])
        left, near = ~early & (gaps <= reach[rows]), d <= reach[row]
        more = self._within(columns, reach, rows[left], leaves[left])
        row, d, at = (np.concatenate([a[near], b]) for a, b in zip((row, d, at), more))
        order = np.lexsort((at, d, row))
        kept = order[np.searchsorted(row[order], every)[:, None] + np.arange(self.k)]
        return at[kept], d[kept]


def grown_tree(examples: np.ndarray, k: int) -> Tree | None:
    """A tree of the examples, or None if these are few enough to compare all of them."""
    return Tree.grown(examples, k) if len(examples) > SCANNED_EXAMPLES and np.isfinite(examples).all() else None


def nearest(rows: np.ndarray, examples: np.ndarray, k: int, tree: Tree | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and squared distances of the k nearest examples of each row, nearest first.

    Examples come in ascending order of their ids, so taking the smaller position
    on equal distance takes the smaller id. ``tree`` is theirs, if it was grown before.
    """
    if tree is None and len(rows) >= ROWS_WORTH_A_TREE:
        tree = grown_tree(examples, k)
    found_i, found_d = np.empty((len(rows), min(k, len(examples))), np.int64), np.empty((len(rows), min(k, len(examples))))
    in_tree = np.isfinite(rows).all(axis=1) & (tree is not None)
    for some, size, search in (
        (np.flatnonzero(in_tree), TREE_ROWS, lambda points: tree.nearest(points)),
        (np.flatnonzero(~in_tree), ROW_BATCH, lambda points: _scan(points, examples, k)),
    ):
        for lo in range(0, len(some), size):
            at = some[lo : lo + size]
            found_i[at], found_d[at] = search(rows[at])
    return found_i, found_d


def vote(labels: np.ndarray) -> np.ndarray:
    """Most frequent label per row; ties to the smaller label."""
    counts = (labels[:, :, None] == labels[:, None, :]).sum(axis=2)
    top = counts.max(axis=1, keepdims=True)
    candidates = np.where(counts == top, labels, np.iinfo(np.int64).max)
    return candidates.min(axis=1)


@dataclass(frozen=True)
class Model:
    """A table of labelled examples and the column, ``out``, that its estimates go to.

    Regression averages the neighbours' targets; classification takes their most
    frequent label (ties to the smaller label). A regression of several ``target``
    columns gives an array, one mean for each. With ``measured``, the name of a column,
    only rows with a value in it get an estimate, for callers that compare the two.
    """

    examples: DataFrame
    features: list[str]
    target: str | tuple[str, ...]
    out: str
    k: int = 5
    classify: bool = False
    id_col: str = "example_id"
    measured: str | None = None

    @property
    def type(self) -> str:
        return "int" if self.classify else "double" if isinstance(self.target, str) else "array<double>"

    @property
    def targets(self) -> list[str]:
        return [self.target] if isinstance(self.target, str) else list(self.target)

    def collected(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Points and targets in order of the example ids, or None above ``BROADCAST_LIMIT`` examples.

        One job reads at most ``BROADCAST_LIMIT + 1`` rows, so an oversized table
        is recognised without being collected.
        """
        pdf = self.examples.select(self.id_col, *self.features, *self.targets).limit(BROADCAST_LIMIT + 1).toPandas()
        if len(pdf) > BROADCAST_LIMIT:
            return None
        pdf = pdf.sort_values(self.id_col, kind="stable")
        return pdf[self.features].to_numpy(np.float64), pdf[self.target if isinstance(self.target, str) else self.targets].to_numpy(np.int64 if self.classify else np.float64)


def _broadcast_estimate(df: DataFrame, model: Model, example_table: tuple[np.ndarray, np.ndarray], inputs: list[str], on_error: str) -> Column:
    k, classify = model.k, model.classify
    grown = grown_tree(example_table[0], k)
    # As plain arrays, for a class in a broadcast would have to be installed on the executors.
    shared = df.sparkSession.sparkContext.broadcast((*example_table, grown and vars(grown)))

    def score(*columns: pd.Series) -> pd.Series:
        points, targets, parts = shared.value
        try:
            tree = parts and Tree(**parts)
            picked = targets[nearest(np.column_stack([c.to_numpy(np.float64) for c in columns]), points, k, tree)[0]]
            values = vote(picked) if classify else picked.mean(axis=1)
        except Exception:
            if on_error != "zero":
                raise
            values = np.zeros((len(columns[0]), *targets.shape[1:]))
        return pd.Series(values.astype(np.int32) if classify else list(values) if values.ndim > 1 else values)

    def score_measured(measured: pd.Series, *columns: pd.Series) -> pd.Series:
        values = score(*[c[measured] for c in columns])
        return values.set_axis(measured.index[measured]).reindex(measured.index)

    if model.measured:
        return F.pandas_udf(score_measured, model.type)(F.col(model.measured).isNotNull(), *inputs)
    return F.pandas_udf(score, model.type)(*inputs)


@dataclass(frozen=True)
class Cells:
    """A binary tree that halves a space ``depth`` times, with the bounding box of the examples below each node.

    The children of node i are 2i + 1 and 2i + 2; the last 2 ** depth nodes are the cells.
    """

    depth: int
    axes: np.ndarray
    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @staticmethod
    def parted(sample: np.ndarray, depth: int) -> Cells:
        """A tree without boxes, split at the median of the feature that varies most in a sample."""
        inner, width = (1 << depth) - 1, sample.shape[1]
        axes, splits, members = np.zeros(inner, np.int64), np.full(inner, np.inf), {0: sample}
        for node in range(inner):
            points = members.pop(node)
            if len(points):
                axes[node] = points.std(axis=0).argmax()
                splits[node] = np.median(points[:, axes[node]])
            above = points[:, axes[node]] > splits[node]
            members[2 * node + 1], members[2 * node + 2] = points[~above], points[above]
        nodes = 2 * inner + 1
        return Cells(depth, axes, splits, np.full((nodes, width), np.inf), np.full((nodes, width), -np.inf), np.zeros(inner + 1, np.int64))

    def bounded(self, boxes: pd.DataFrame) -> Cells:
        """The tree with its boxes, from the rows (cell, n, low_0, ..., high_0, ...)."""
        low, high, counts = self.low.copy(), self.high.copy(), self.counts.copy()
        at, width = boxes["cell"].to_numpy(np.int64), low.shape[1]
        counts[at] = boxes["n"]
        low[at + len(self.axes)] = boxes[[f"low_{i}" for i in range(width)]]
        high[at + len(self.axes)] = boxes[[f"high_{i}" for i in range(width)]]
        for node in range(len(self.axes) - 1, -1, -1):
            low[node] = low[2 * node + 1 : 2 * node + 3].min(axis=0)
            high[node] = high[2 * node + 1 : 2 * node + 3].max(axis=0)
        return Cells(self.depth, self.axes, self.splits, low, high, counts)

    def home(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point falls into."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axes[node]] > self.splits[node])
        return node - len(self.axes)

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a cell whose box is no farther than the point's squared ``reach``."""
        rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            rows, nodes = np.repeat(rows, 2), np.repeat(2 * nodes + 1, 2) + np.tile([0, 1], len(nodes))
            gap = np.maximum(np.maximum(self.low[nodes] - points[rows], points[rows] - self.high[nodes]), 0.0)
            near = ~((gap * gap).sum(axis=1) > reach[rows] * (1 + 1e-9))
            rows, nodes = rows[near], nodes[near]
        cells = nodes - len(self.axes)
        filled = self.counts[cells] > 0
        return rows[filled], cells[filled]


def _in_cells(model: Model, names: list[str]) -> tuple[DataFrame, Cells]:
    """The examples with their cell, and the cells.

    Of examples with the same features only the k smallest ids can be neighbours, so the
    others are left out and no cell is filled by copies.
    """
    points = [F.col(c).cast("double").alias(n) for c, n in zip(model.features, names)]
    targets = [F.col(c).cast("double").alias(f"t{i}") for i, c in enumerate(model.targets)]
    copies = Window.partitionBy(*names).orderBy("id")
    examples = model.examples.select(F.col(model.id_col).cast("long").alias("id"), *points, *targets)
    examples = staged(examples.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= model.k).drop("copy"), "examples")
    wanted = min(max(-(-examples.count() // CELL_EXAMPLES), 1), MOST_CELLS)
    sample = examples.select("id", *names).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_EXAMPLES).toPandas()[names].to_numpy(np.float64)
    tree = Cells.parted(sample, (wanted - 1).bit_length())

    def cell(*columns: pd.Series) -> pd.Series:
        return pd.Series(tree.home(np.column_stack([c.to_numpy(np.float64) for c in columns])), dtype=np.int32)

    placed = staged(examples.withColumn("cell", F.pandas_udf(cell, "int")(*names)), "cells")
    ends = [f(n).alias(f"{end}_{i}") for end, f in (("low", F.min), ("high", F.max)) for i, n in enumerate(names)]
    return placed, tree.bounded(placed.groupBy("cell").agg(F.count("*").alias("n"), *ends).toPandas())


def _search(rows: DataFrame, examples: DataFrame, names: list[str], model: Model, on_error: str) -> DataFrame:
    """(_row, found): the k nearest examples of each row in the cell given with it, nearest first.

    The rows of a cell are dealt out to as many tasks as they need, and its examples go to each.
    """
    k, targets = model.k, [f"t{i}" for i in range(len(model.targets))]
    tasks = rows.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("tasks"))
    tasks = F.broadcast(staged(tasks, "tasks"))  # at most MOST_CELLS rows
    left = rows.join(tasks, "cell").withColumn("task", F.pmod(F.xxhash64("_row"), F.col("tasks")).cast("int")).drop("tasks")
    right = examples.join(tasks, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    found_type = pa.struct([("d", pa.float64()), ("id", pa.int64()), ("targets", pa.list_(pa.float64()))])

    def score(some: pa.Table, others: pa.Table) -> pa.Table:
        matrix = lambda table, columns: np.column_stack([table[c].to_numpy() for c in columns])
        if not some.num_rows or not others.num_rows:
            return pa.table({"_row": pa.array([], pa.int64()), "found": pa.array([], pa.list_(found_type))})
        others = others.sort_by("id")
        n = min(k, others.num_rows)
        try:
            idx, d = nearest(matrix(some, names), matrix(others, names), n)
            ids, values = others["id"].to_numpy()[idx], matrix(others, targets)[idx]
        except Exception:
            if on_error != "zero":
                raise
            # Nearer than any example, so that zeros win over what other cells hold.
            d, ids, values = np.full((some.num_rows, n), -1.0), np.full((some.num_rows, n), -1), np.zeros((some.num_rows, n, len(targets)))
        each = pa.ListArray.from_arrays(np.arange(ids.size + 1, dtype=np.int32) * len(targets), values.ravel())
        flat = pa.StructArray.from_arrays([pa.array(d.ravel()), pa.array(ids.ravel()), each], fields=list(found_type))
        return pa.table({"_row": some["_row"], "found": pa.ListArray.from_arrays(np.arange(some.num_rows + 1, dtype=np.int32) * n, flat)})

    pairs = left.groupBy("cell", "task").cogroup(right.groupBy("cell", "task"))
    return pairs.applyInArrow(score, "_row long, found array<struct<d: double, id: long, targets: array<double>>>")


def nearest_in_cells(df: DataFrame, model: Model, inputs: list[str] | None = None, out: str = "neighbours", on_error: str = "raise") -> DataFrame:
    """``df`` with ``out``: the k nearest examples of each row, nearest first, as (d, id, targets).

    ``d`` is the squared distance. ``inputs`` names the columns of ``df`` with the model's
    features. Without any examples ``out`` is null.
    """
    inputs, k = inputs or model.features, model.k
    names = [f"f{i}" for i in range(len(inputs))]
    examples, cells = _in_cells(model, names)
    shared = df.sparkSession.sparkContext.broadcast(cells)
    # Row ids are fixed by materialising them once, so all uses below agree.
    rows = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    points = rows.select("_row", *[F.col(c).cast("double").alias(n) for c, n in zip(inputs, names)])
    matrix = lambda columns: np.column_stack([c.to_numpy(np.float64) for c in columns])

    def home(*columns: pd.Series) -> pd.Series:
        return pd.Series(shared.value.home(matrix(columns)), dtype=np.int32)

    def others(at: pd.Series, reach: pd.Series, *columns: pd.Series) -> pd.Series:
        pairs, visited = shared.value.within(matrix(columns), reach.to_numpy(np.float64))
        new = visited != at.to_numpy()[pairs]
        ends = np.cumsum(np.bincount(pairs[new], minlength=len(at)))[:-1]
        return pd.Series(np.split(visited[new].astype(np.int32), ends))

    homes = points.withColumn("cell", F.pandas_udf(home, "int")(*names))
    first = staged(_search(homes, examples, names, model, on_error), "nearest")
    reach = F.when(F.size("found") == k, F.element_at("found", -1)["d"]).otherwise(F.lit(float("inf")))
    left = homes.join(first.select("_row", reach.alias("reach")), "_row", "left").fillna(float("inf"), ["reach"])
    cell = F.explode(F.pandas_udf(others, "array<int>")("cell", "reach", *names))
    further = staged(left.select("_row", *names, cell.alias("cell")), "further-cells")
    every = first.unionByName(_search(further, examples, names, model, on_error))
    best = every.groupBy("_row").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias(out))
    return rows.join(best, "_row", "left").drop("_row")


def neighbours_estimate(neighbours: str, model: Model) -> Column:
    """The model's estimate from the neighbours of ``nearest_in_cells``."""

    def mean(i: int) -> Column:
        return F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + x["targets"][i]) / F.size(neighbours)

    if not model.classify:
        means = [mean(i) for i in range(len(model.targets))]
        return means[0] if isinstance(model.target, str) else F.array(*means)
    labels = F.transform(neighbours, lambda x: x["targets"][0])
    votes = F.transform(
        F.array_distinct(labels), lambda t: F.struct((-F.size(F.filter(labels, lambda other: other == t))).alias("n"), t.alias("label"))
    )
    return F.array_min(votes)["label"].cast("int")


def predict_all(df: DataFrame, models: list[Model], impute: bool = True, on_error: str = "raise") -> DataFrame:
    """``df`` with the estimate of each of ``models``, all scored in one pass.

    Feature values are read into working columns, so the input columns
    themselves are returned unchanged. Without ``impute`` they must not be null.
    A scoring failure raises; ``on_error="zero"`` instead scores the failed
    batch as zeros (which read as Running), for callers that prefer a
    complete table over a failed job.
    """
    inputs = {c: f"_in_{c}" for model in models for c in model.features}
    data = df.withColumns({name: F.col(c).cast("double") for c, name in inputs.items()})
    if impute:
        data = impute_by_well(data, list(inputs.values()))
    estimates = {}
    for model in models:
        features = [inputs[c] for c in model.features]
        example_table = model.collected()
        if example_table is None:
            data = nearest_in_cells(data, model, features, "_neighbours", on_error)
            estimate = neighbours_estimate("_neighbours", model)
            estimate = F.when(F.col(model.measured).isNotNull(), estimate) if model.measured else estimate
            data = data.withColumn(model.out, estimate).drop("_neighbours")
        else:
            estimates[model.out] = _broadcast_estimate(df, model, example_table, features, on_error)
    return data.withColumns(estimates).drop(*inputs.values())


def predict(
    df: DataFrame,
    examples: DataFrame,
    features: list[str],
    target: str,
    out: str,
    k: int = 5,
    classify: bool = False,
    id_col: str = "example_id",
    impute: bool = True,
    on_error: str = "raise",
) -> DataFrame:
    """``df`` with column ``out``, the estimate of a single model; see :func:`predict_all`."""
    return predict_all(df, [Model(examples, features, target, out, k, classify, id_col)], impute, on_error)
