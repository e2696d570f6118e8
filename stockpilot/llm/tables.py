"""Reading corpus tables and running Python over Arrow batches of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Words are runs of anything but these six characters.
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows turned into Python objects at a time; bounds a worker's memory.
SLICE_ROWS = 500


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def map_slices(df: DataFrame, make: Callable[[], Callable], schema: str | T.StructType) -> DataFrame:
    """Run Python over ``df`` in slices of rows, one list per column.

    ``make`` is called once per task and returns the function for the slices:
    it takes one list per column of ``df`` and returns one list (or NumPy
    array) per column of ``schema``; it may return any number of rows.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = work(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(made, out, strict=True)], schema=out)

    return df.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: tuple[int, int], rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    ``fold`` is (modulus, remainder): documents whose crc32 of the id, as text,
    leaves that remainder are never learned from. The sample is the rows with
    the smallest hash of their id, so it is the same in every run; being
    bounded by ``rows``, its ids are broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .where(F.crc32(F.col("doc_id").cast("string")) % fold[0] != fold[1])
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def held_out(fold: tuple[int, int]):
    """Whether a row's document belongs to the held-out fold (a null id does not)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % fold[0] == fold[1], F.lit(False))
