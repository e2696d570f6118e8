"""A corpus made ready for training: filtered, deduplicated, redacted, mixed and tokenized.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm import byte_bpe, secret_scan, simhash_dedup, source_mix, toxicity
from stockpilot.llm.tables import read
from stockpilot.sources.store import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.without_toxic(docs, read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class stays, the one with the smallest id."""
    return simhash_dedup.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document stays, with its secrets masked."""
    return _measured(secret_scan.redacted(docs), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources take their target shares; a document comes once for each pass that draws words of it."""
    return _measured(source_mix.mixed_documents(docs), docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, ready to be packed for training."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """With n_chars brought up to date and the columns of ``docs``."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; their results are stored under the session's shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
