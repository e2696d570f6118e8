"""Vectors from a table of embeddings, and their passage to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame) -> DataFrame:
    """The rows of ``embeddings`` that have an id and a vector to compare; all columns stay.

    Left out are rows without an id, vectors that are null, empty or hold a
    null or non-finite component, and vectors of another length than most
    (of the smaller length, if two are as frequent).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = embeddings.where("vec_id is not null and size(embedding) > 0").where(F.coalesce(finite, F.lit(False)))
    length = F.size("embedding")
    usual = sound.groupBy(length.alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    return sound.where(length == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A list column of equal lengths as (rows, length)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(rows, -1 if rows else 0)
