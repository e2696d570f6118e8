"""Exact top-k search by inner product, reading sorted lists without random access.

Each block of vectors has one list per dimension, sorted by value. The lists are
read from the end that adds most to a query's score, ever deeper. Whatever is
unread lies between the last value read and the end of its list, so every
vector has a lower and an upper score bound. Reading stops once no other vector
can reach the k-th lower bound; the scores of those that remain are resolved.

A query set and a block meet in matrix products. Queries are sent to the blocks
in sets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpilot.llm.tables import read

TOP = 5
SCALE = 256
QUERY_EVERY = 50
#: Queries broadcast at a time, rows per block, and queries that meet a block at a time.
QUERIES_AT_ONCE = 20_000
BLOCK_ROWS = 4_096
QUERY_ROWS = 256
#: Shares of the lists read before bounds are compared.
DEPTHS = (0.5, 0.75, 0.9)


class SortedLists:
    """The lists of one block: how much of each vector is known after reading to a depth."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.sorted = np.sort(self.vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper scores (vector, query) after reading that share of each list."""
        rows = len(self.vectors)
        read_rows = max(1, int(rows * depth))
        up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        high, low = self.sorted[rows - read_rows], self.sorted[read_rows - 1]
        top, bottom = self.sorted[-1], self.sorted[0]
        # Positive weights read from the top, negative ones from the bottom.
        upper = np.maximum(np.minimum(self.vectors, top), bottom)
        seen_high, seen_low = self.vectors >= high, self.vectors <= low
        most = np.where(seen_high, upper, high) @ up + np.where(seen_low, upper, low) @ down
        least = np.where(seen_high, upper, bottom) @ up + np.where(seen_low, upper, top) @ down
        return least, most

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ query


def search_block(ids: np.ndarray, lists: SortedLists, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray,
                 top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query (by index): ids and exact scores of the vectors that may be among its ``top`` highest.

    ``floor`` has the k-th highest score known of each query and is raised.
    """
    own = ids[:, None] == query_ids[None, :]
    open_ = ~own
    for depth in DEPTHS:
        least, most = lists.bounds(queries, depth)
        if len(ids) > top:
            least[own] = -np.inf
            floor = np.maximum(floor, np.partition(least, len(ids) - top, axis=0)[len(ids) - top])
        open_ &= most >= floor
        if open_.sum() <= top * len(query_ids):
            break
    for q in range(len(query_ids)):
        rows = np.flatnonzero(open_[:, q])
        exact = lists.scores(rows, queries[q])
        best = np.lexsort((ids[rows], -exact))[:top]
        best = best[exact[best] >= floor[q]]
        yield q, ids[rows[best]], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors of highest integer inner product for each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``values`` (array of long). Only vectors as long as the query are
    candidates, but for the one with its id; ties go to the smaller id. Repeated
    rows of one id are one vector, the smallest if they differ. Sums must stay below 2^53.
    """
    spark = vectors.sparkSession
    # Before the search, since copies of one vector would take the places of its neighbours.
    vectors, queries = (df.groupBy("vec_id").agg(F.min("values").alias("values")) for df in (vectors, queries))
    n = queries.count()
    sets = max(1, -(-n // QUERIES_AT_ONCE))
    found = None
    for number in range(sets):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number).toArrow() if n else None
        part = _search(vectors, spark.sparkContext.broadcast(_by_length(rows) if n else {}), top)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def _by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, one matrix for each length of vector."""
    ids, values = np.asarray(rows["vec_id"]), rows["values"]
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    lengths, flat = np.asarray(pc.list_value_length(values)), np.asarray(values.flatten())
    return {int(n): (ids[lengths == n], flat[np.repeat(lengths == n, lengths)].reshape(-1, n)) for n in np.unique(lengths)}


def _search(vectors: DataFrame, sent, top: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        floors = {length: np.full(len(ids), -np.inf) for length, (ids, _) in sent.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                for length, (ids, values) in _by_length(batch.slice(at, BLOCK_ROWS)).items():
                    if length in sent.value:
                        _search_all(ids, SortedLists(values), *sent.value[length], floors[length], best, top)
        rows = [(query_id, vec_id, int(-score)) for query_id, ranked in best.items() for score, vec_id in ranked]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def _search_all(ids: np.ndarray, lists: SortedLists, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray,
                best: dict[int, list[tuple[float, int]]], top: int) -> None:
    """Search one block for all queries; raises ``floor`` and keeps the ``best`` (-score, id) per query id."""
    for first in range(0, len(query_ids), QUERY_ROWS):
        some = slice(first, first + QUERY_ROWS)
        for q, found, scores in search_block(ids, lists, query_ids[some], queries[some].astype(np.float64), floor[some], top):
            if len(found):
                query_id = int(query_ids[first + q])
                ranked = sorted({*best.get(query_id, ()), *zip((-scores).tolist(), found.tolist(), strict=True)})[:top]
                best[query_id] = ranked
                if len(ranked) == top:
                    floor[first + q] = -ranked[-1][0]


def whole_numbers(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, values): components times ``scale``, rounded down.

    Rows without an id, and vectors that are null, empty or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where("vec_id is not null and size(embedding) > 0").where(F.coalesce(finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = whole_numbers(read(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
