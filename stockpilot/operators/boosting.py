"""Boosted regression trees over numbers and one-hot categories, without the zeros of the indicators.

A one-hot indicator splits rows into those of one category value and the rest,
and what such a split gains follows from the number and sum of that value's
rows alone. So a row carries one code per category in place of an indicator
per value, and a pass over the rows costs the same however many values there
are.

Rows are dealt to partitions by the ``wide`` category, the one with many
values: each partition judges the splits on its own values and returns only
the best of each node. Counts by number range and by the values of the
``narrow`` category are small and are added up over the partitions.

A tree takes several passes over the rows. Each is a job over all partitions,
except for tables of a single partition: there a job would take longer to start
than to run, so one job makes all passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.sources.store import checkpointed

T = TypeVar("T")
# Ranges that a number is cut into.
RANGES = 32
# Fewer rows than this, some 10 MB, are not worth a task of their own: a pass over them takes less time than a job takes to start.
ROWS_PER_TASK = 500_000
# Rounds after which the rows' state is written to the shared folder, which ends its lineage.
ROUNDS_PER_CHECKPOINT = 20
# A code above all others: no row goes right.
NOWHERE = np.iinfo(np.int32).max


class Category(NamedTuple):
    """A column of codes from 0 to ``size`` - 1; the last is the baseline, which has no indicator."""
    column: str
    size: int


class Tree(NamedTuple):
    """Splits in heap order, and the values of the leaves below them.

    A row goes right if its code of the split's column is above ``code`` (numbers) or equals it (categories).
    """
    column: np.ndarray
    code: np.ndarray
    leaves: np.ndarray


class Growth(NamedTuple):
    """What a pass over the rows needs to know of the tree that is being grown."""
    seed: int
    round_no: int
    row_share: float
    feature_share: float
    narrow: int
    wide: int


class Rows(NamedTuple):
    """Training rows of one partition: number ranges, category codes (``wide`` as positions in ``values``), what is left to explain."""
    number: int
    ranges: np.ndarray
    narrow: np.ndarray
    wide: np.ndarray
    values: np.ndarray
    residual: np.ndarray

    def sampled(self, growth: Growth) -> Walk:
        """The rows that a round's tree is grown on."""
        chosen = np.flatnonzero(np.random.default_rng((growth.seed, growth.round_no, self.number)).random(len(self.residual)) < growth.row_share)
        return self.walk(chosen)

    def walk(self, chosen: np.ndarray | slice = slice(None)) -> Walk:
        columns = [self.ranges[:, c] for c in range(self.ranges.shape[1])] + [self.narrow, self.wide]
        return Walk(self.number, [column[chosen].astype(np.int32, copy=False) for column in columns], self.values, self.residual[chosen].astype(float))

    def explained(self, tree: Tree, depth: int) -> Rows:
        """The rows with the tree's part taken off what is left to explain."""
        return self._replace(residual=(self.residual - tree.leaves[self.walk().nodes(tree, depth)]).astype(np.float32))


class Walk:
    """Rows on their way down a tree while it is grown."""

    def __init__(self, number: int, columns: list[np.ndarray], values: np.ndarray, residual: np.ndarray):
        self.number, self.columns, self.values, self.residual = number, columns, values, residual
        self.depth, self.node = 0, np.zeros(len(residual), np.int64)
        self.counted: tuple[int, list[np.ndarray]] = (-1, [])

    def counts(self, tree: Tree, depth: int, sizes: list[int]) -> list[np.ndarray]:
        """For each column, the number of rows and their sum by node at ``depth`` and code.

        Where the level above was counted, only the smaller child of each of
        its nodes is: the other child has what is left of the node.
        """
        node, before = self.nodes(tree, depth), self.counted

        def count(chosen: np.ndarray | slice, group: np.ndarray, groups: int) -> list[np.ndarray]:
            residual, found = self.residual[chosen], []
            for column, size in zip(self.columns, sizes):
                key = group * size + column[chosen]
                found.append(np.stack([np.bincount(key, minlength=groups * size), np.bincount(key, residual, groups * size)]).reshape(2, groups, size))
            return found

        if before[0] != depth - 1 or not depth:
            self.counted = depth, count(slice(None), node, 2**depth)
            return self.counted[1]
        parents = np.arange(2 ** (depth - 1))
        smaller = np.bincount(node, minlength=2**depth).reshape(-1, 2).argmin(axis=1)
        chosen = np.flatnonzero(node % 2 == smaller[node // 2])
        found = []
        for whole, part in zip(before[1], count(chosen, node[chosen] // 2, len(parents))):
            both = np.empty((2, len(parents), 2, whole.shape[2]))
            both[:, parents, smaller], both[:, parents, 1 - smaller] = part, whole - part
            found.append(both.reshape(2, 2**depth, -1))
        self.counted = depth, found
        return found

    def nodes(self, tree: Tree, depth: int) -> np.ndarray:
        """Each row's node among those at ``depth``, counted from the left; never above an earlier call's."""
        wide = len(self.columns) - 1
        while self.depth < depth:
            level = slice(2**self.depth - 1, 2 ** (self.depth + 1) - 1)
            column, code = tree.column[level], tree.code[level]
            # The wide category's codes as positions in this partition's values.
            at = np.minimum(np.searchsorted(self.values, code), len(self.values) - 1)
            code = np.where(column == wide, np.where(self.values[at] == code, at, -1), code)
            right = np.zeros(len(self.node), bool)
            for c in np.unique(column[code != NOWHERE]):
                # Nodes that split on another column send no row right here.
                own = np.where(column == c, code, NOWHERE).astype(np.int32)[self.node]
                right |= self.columns[c] > own if c < wide - 1 else self.columns[c] == own
            self.node = 2 * self.node + right
            self.depth += 1
        return self.node


def gains(n: np.ndarray, total: np.ndarray, node_n: np.ndarray, node_total: np.ndarray) -> np.ndarray:
    """By how much the squared error falls if ``n`` rows with sum ``total`` leave their node."""
    rest = node_n - n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = total**2 / n + (node_total - total) ** 2 / rest - node_total**2 / node_n
    return np.where((n > 0) & (rest > 0), gain, 0.0)


@dataclass
class BoostedTrees:
    """Trees whose sum is the prediction."""

    numbers: list[str]
    bounds: list[np.ndarray]
    narrow: Category
    wide: Category
    trees: list[Tree]
    depth: int

    @property
    def numFeatures(self) -> int:
        return len(self.numbers) + self.narrow.size + self.wide.size - 2

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        return sum(1 + 2 * int((tree.code != NOWHERE).sum()) for tree in self.trees)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``."""
        trees, bounds, depth, values = self.trees, self.bounds, self.depth, np.arange(self.wide.size)

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            codes = [np.searchsorted(cuts, column.to_numpy(float)) for cuts, column in zip(bounds, columns)]
            codes += [column.to_numpy(np.int64) for column in columns[len(bounds):]]
            total = np.zeros(len(codes[0]))
            for tree in trees:
                total += tree.leaves[Walk(0, codes, values, total).nodes(tree, depth)]
            return pd.Series(total)

        return rows.withColumn("prediction", predicted(*(F.col(c).cast("double") for c in self.numbers), self.narrow.column, self.wide.column))


def packed(bounds: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a partition's rows (numbers, narrow and wide code, label) into one value."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        *numbers, narrow, wide, label = (column.to_numpy() for column in pa.Table.from_batches(found).columns)
        ranges = np.column_stack([np.searchsorted(cuts, column) for cuts, column in zip(bounds, numbers)]).astype(np.uint8)
        values, position = np.unique(wide.astype(np.int32), return_inverse=True)
        arrays = (ranges, narrow.astype(np.int32), position.astype(np.int32), values, label.astype(np.float32))
        yield pa.RecordBatch.from_pydict({"rows": pa.array([pickle.dumps(arrays)], pa.binary())})

    return pack


def judge(rows: Walk, growth: Growth, tree: Tree, depth: int, node_n: np.ndarray, node_total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and sums by node and code, and each node's best split on a value of the wide category.

    The first has a row each for the number of rows and their sum; the second
    holds gain, code, number of rows and sum by node.
    """
    numbers = len(rows.columns) - 2
    *small, (n, total) = rows.counts(tree, depth, [RANGES] * numbers + [growth.narrow, len(rows.values)])
    offered = np.random.default_rng((growth.seed, growth.round_no, depth, rows.number)).random(n.shape) < growth.feature_share
    gain = gains(n, total, node_n[:, None], node_total[:, None]) * (offered & (rows.values != growth.wide - 1))
    best, at = gain.argmax(axis=1), np.arange(2**depth)
    return np.concatenate(small, axis=2), np.stack([gain[at, best], rows.values[best], n[at, best], total[at, best]])


def split_nodes(found: list[tuple[np.ndarray, np.ndarray]], growth: Growth, depth: int, numbers: int, node_n: np.ndarray,
                node_total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best split of each node at ``depth``: its column and code, and the number and sum of the rows that go right."""
    n, total = sum(small for small, _ in found)
    for c in range(numbers):
        # Rows above a range's upper end, rather than in it.
        part = slice(c * RANGES, (c + 1) * RANGES)
        for counts in (n, total):
            counts[:, part] = counts[:, part].sum(axis=1, keepdims=True) - counts[:, part].cumsum(axis=1)
    offered = np.random.default_rng((growth.seed, growth.round_no, depth)).random((len(n), numbers + growth.narrow)) < growth.feature_share
    # A number is offered or not as a whole, a category's values one by one; the baseline never is.
    offered = np.concatenate([offered[:, :numbers].repeat(RANGES, axis=1), offered[:, numbers:]], axis=1)
    offered[:, -1] = False
    gain = gains(n, total, node_n[:, None], node_total[:, None]) * offered
    best, at = gain.argmax(axis=1), np.arange(len(n))
    column = np.minimum(best // RANGES, numbers)
    splits = np.stack([gain[at, best], column, best - column * RANGES, n[at, best], total[at, best]])
    for _, (wide_gain, code, wide_n, wide_total) in found:
        splits = np.where(wide_gain > splits[0], np.stack([wide_gain, np.full(len(n), numbers + 1), code, wide_n, wide_total]), splits)
    gain, column, code, right_n, right_total = np.where(splits[0] > 1e-9, splits, np.array([[0], [0], [NOWHERE], [0], [0]]))
    return column.astype(np.int64), code.astype(np.int64), right_n, right_total


def total_of(rows: Walk) -> tuple[int, float]:
    return len(rows.residual), float(rows.residual.sum())


# Runs a step on the sampled rows of each partition and gives back what all of them found.
Everywhere = Callable[[Callable[[Walk], T]], list[T]]


def grow(everywhere: Everywhere, growth: Growth, depth: int, numbers: int, weight: float) -> Tree:
    """One tree, level by level; every level is one pass over the rows."""
    tree = Tree(np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, NOWHERE, np.int64), np.zeros(2**depth))
    node_n, node_total = (np.array([float(sum(part))]) for part in zip(*everywhere(total_of)))
    for level in range(depth):
        found = everywhere(lambda r: judge(r, growth, tree, level, node_n, node_total))
        column, code, right_n, right_total = split_nodes(found, growth, level, numbers, node_n, node_total)
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        tree.column[nodes], tree.code[nodes] = column, code
        node_n = np.stack([node_n - right_n, right_n], axis=1).ravel()
        node_total = np.stack([node_total - right_total, right_total], axis=1).ravel()
    return tree._replace(leaves=weight * node_total / np.maximum(node_n, 1.0))


class Course(NamedTuple):
    """How many trees to grow, and how."""
    rounds: int
    depth: int
    step: float
    numbers: int
    growth: Growth

    def tree(self, everywhere: Everywhere, growth: Growth) -> Tree:
        return grow(everywhere, growth, self.depth, self.numbers, self.step if growth.round_no else 1.0)


def grown_at_once(blocks: DataFrame, course: Course) -> list[Tree]:
    """All trees from one job, for rows that lie in one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (value.as_py() for batch in batches for value in batch["rows"]):
            rows, trees = Rows(0, *pickle.loads(block)), []
            for round_no in range(course.rounds):
                growth = course.growth._replace(round_no=round_no)
                sample = rows.sampled(growth)
                trees.append(course.tree(lambda step: [step(sample)], growth))
                rows = rows.explained(trees[-1], course.depth)
            yield pa.RecordBatch.from_pydict({"trees": pa.array([pickle.dumps(trees)], pa.binary())})

    [found] = blocks.mapInArrow(run, "trees binary").collect()
    return pickle.loads(found["trees"])


def grown_by_passes(blocks: DataFrame, course: Course) -> list[Tree]:
    """All trees from a job per pass over the partitions."""
    state = blocks.rdd.mapPartitionsWithIndex(lambda number, found: (Rows(number, *pickle.loads(r["rows"])) for r in found))
    state.persist(StorageLevel.MEMORY_AND_DISK)
    before, trees = None, []
    for round_no in range(course.rounds):
        growth = course.growth._replace(round_no=round_no)
        tree = course.tree(lambda step: state.map(lambda r: step(r.sampled(growth))).collect(), growth)
        trees.append(tree)
        if before is not None:
            before.unpersist()
        before, state = state, state.map(lambda r, tree=tree: r.explained(tree, course.depth)).persist(StorageLevel.MEMORY_AND_DISK)
        if round_no % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
            state.checkpoint()
    for left in (before, state):
        if left is not None:
            left.unpersist()
    return trees


def upper_bounds(rows: DataFrame, numbers: Iterable[str]) -> list[np.ndarray]:
    """Upper ends of each number's ranges but the last, each holding about as many rows."""
    shares = [i / RANGES for i in range(1, RANGES)]
    return [np.unique(np.array(cuts, float)) for cuts in rows.approxQuantile(list(numbers), shares, 0.001)]


def fit(rows: DataFrame, numbers: list[str], narrow: Category, wide: Category, label: str, order: list[str], *,
        rounds: int, depth: int, step: float, row_share: float, feature_share: float, seed: int) -> BoostedTrees:
    """Grow ``rounds`` trees, each on what the ones before leave unexplained.

    The first tree counts in full and the others by ``step``. Each sees
    ``row_share`` of the rows, and each node ``feature_share`` of the numbers
    and indicators. ``order`` names columns that together tell rows apart, so
    that training again samples the same rows.
    """
    doubles = [F.col(c).cast("double").alias(c) for c in numbers]
    typed = rows.select(*doubles, F.col(narrow.column).cast("int"), F.col(wide.column).cast("int"), F.col(label).cast("double"), *order)
    bounds = upper_bounds(typed, numbers)
    partitions = min(rows.rdd.getNumPartitions(), 1 + rows.count() // ROWS_PER_TASK)
    dealt = typed.repartition(partitions, wide.column).sortWithinPartitions(*order).drop(*order)
    blocks = checkpointed(dealt.mapInArrow(packed(bounds), "rows binary"))
    course = Course(rounds, depth, step, len(numbers), Growth(seed, 0, row_share, feature_share, narrow.size, wide.size))
    trees = (grown_at_once if blocks.rdd.getNumPartitions() == 1 else grown_by_passes)(blocks, course)
    return BoostedTrees(numbers, bounds, narrow, wide, trees, depth)
