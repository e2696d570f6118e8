"""Compression of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by ball k-means. The parts assigned to an entry form a
ball around it. Only entries closer than twice the ball's radius can take parts
over; they are its neighbours. Within the ball each part lies in a ring between
half the distances to two neighbours, and is compared only with the nearer
ones. Parts nearer than half the distance to every other entry stay without a
comparison, and a pair of entries that did not move is not compared again.

Components are whole numbers and so are all distances, so results do not
depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import read
from stockpilot.llm.vectors import matrix, usable
from stockpilot.sources.store import HadoopFiles, shared_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Copies of each label's total, which spread the rows of a frequent label over tasks.
COPIES = 64


def distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number points from one entry."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


def assign(points: np.ndarray, old: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` (ties: the first) for each point, and its squared distance.

    ``old`` are the nearest entries before those marked in ``moved`` changed;
    with all marked, any entries will do.
    """
    new, best = old.copy(), np.empty(len(points), np.int64)
    for entry in np.unique(old):
        ball = np.flatnonzero(old == entry)
        inside, own = points[ball], distances(points[ball], book[entry])
        between = distances(book, book[entry])
        neighbours = np.flatnonzero((between <= 4 * own.max()) & (moved | moved[entry]))
        neighbours = neighbours[neighbours != entry]
        neighbours = neighbours[np.argsort(between[neighbours], kind="stable")]
        ring = np.searchsorted(between[neighbours], 4 * own, side="right")
        nearest, least = np.full(len(ball), entry), own
        for n, other in enumerate(neighbours):
            rows = np.flatnonzero(ring > n)
            apart = distances(inside[rows], book[other])
            closer = (apart < least[rows]) | ((apart == least[rows]) & (other < nearest[rows]))
            nearest[rows[closer]], least[rows[closer]] = other, apart[closer]
        new[ball], best[ball] = nearest, least
    return new, best


def _assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with their codes under ``books`` (part, entry, position) and the squared distances of all parts together."""
    names = vectors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(names, batch.columns, strict=True))
            parts = matrix(columns["values"], batch.num_rows).reshape(batch.num_rows, len(books), -1)
            old = matrix(columns["code"], batch.num_rows)
            found = [assign(parts[:, i], old[:, i], books[i], moved[i]) for i in range(len(books))]
            codes, errors = (np.stack(some, axis=1) for some in zip(*found, strict=True))
            columns["code"] = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, len(books), dtype=np.int32), codes.ravel())
            columns["error"] = pa.array(errors.sum(axis=1))
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return vectors.mapInArrow(run, vectors.schema)


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's parts averaged and rounded down; entries without parts stay."""
    shape = books.shape
    names = coded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = matrix(batch.column(names.index("values")), batch.num_rows).reshape(batch.num_rows, shape[0], -1)
                codes = matrix(batch.column(names.index("code")), batch.num_rows)
                for part in range(shape[0]):
                    np.add.at(sums[part], codes[:, part], parts[:, part])
                    counts[part] += np.bincount(codes[:, part], minlength=shape[1])[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (np.arange(sums.size), sums.ravel(), counts.ravel())], ["place", "total", "n"])

    # One row per component of the codebooks, however many vectors there are.
    rows = coded.mapInArrow(run, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
    made = books.copy().ravel()
    for place, total, n in rows:
        made[place] = total // n
    return made.reshape(shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, values, ...) with ``code`` and ``error`` in place of the values, and the codebooks.

    ``values`` are arrays of long of one length, a multiple of ``parts``, with
    components below 2^26. The codebooks start from the vectors of the
    ``entries`` smallest ids, one row of each. Rows are stored after each
    round, in the shared folder; the rounds before are removed. Repeated rows
    count each time. Without rows there is no codebook.
    """
    spark = vectors.sparkSession
    files, folder = HadoopFiles(spark), f"{shared_dir(spark)}/part-codes-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ids = [row["vec_id"] for row in vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("values").alias("values")).orderBy("vec_id").collect()
    start = F.array(*[F.lit(0).cast("long")] * parts)
    coded = vectors.withColumns({"code": start, "error": F.lit(0).cast("long")})
    if not first:
        return coded.drop("values"), np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["values"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    coded, moved = stored(coded, "round-0"), np.ones(books.shape[:2], bool)
    for number in range(1, rounds + 1):
        coded = stored(_assigned(coded, books, moved), f"round-{number}")
        files.remove(f"{folder}/round-{number - 1}")
        before, books = books, _means(coded, books)
        moved = (before != books).any(axis=2)
    done = stored(_assigned(coded, books, moved).drop("values"), "codes")
    files.remove(f"{folder}/round-{rounds}")
    return done, books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    embeddings = usable(read(spark, tables_dir, "embeddings"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    # Zeros fill up a length that does not divide into parts.
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.pmod(-F.size("embedding"), F.lit(PARTS))))
    coded, books = compress(embeddings.select(F.col("vec_id").cast("long"), filled.alias("values"), "label"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    dealt = coded.withColumn("dealt", F.pmod(F.xxhash64("vec_id"), F.lit(COPIES)).cast("int"))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return dealt.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("dealt") == F.col("copy"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
