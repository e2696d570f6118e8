"""Structured Streaming job: apply each arriving ledger report to the summary.

Each ledger report file is one micro-batch (``maxFilesPerTrigger=1``); files
are taken oldest first. Batch ``b`` merges its report into summary version
``b`` and writes version ``b + 1`` of the stored summary (version 0 is the
summary the stream started from). Because versions are named after batch
ids and a committed version is never rewritten, a batch replayed after a
crash changes nothing, and a batch that died half-way makes its unfinished
version anew. Readers only ever see committed versions. The summary is kept in
hash buckets, so a small report costs little however large the summary is.

There is no watermark: a late report competes through the merge rule like
any other, and falls in balance are detected within one report only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockpilot.operators.stock import project_ledger
from stockpilot.plans.inventory import INVENTORY_SUMMARY, SUMMARY_BUCKETS, apply_report, stored_summary, to_stored
from stockpilot.sources import readers
from stockpilot.sources.schemas import LEDGER_REPORT
from stockpilot.sources.store import TableStore

#: The columns of Spark's listing of whole files.
FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


def _seed(store: TableStore, seed_path: str | None) -> None:
    if store.latest_version(INVENTORY_SUMMARY) is None:
        store.overwrite(INVENTORY_SUMMARY, to_stored(stored_summary(store, seed_path)), version=0)


def summary_batch_writer(store: TableStore, as_of: dt.date | str | None, fmt: str = readers.PARQUET, buckets: int = SUMMARY_BUCKETS):
    """The ``foreachBatch`` function: one report in, one summary version out.

    A Parquet report comes as its rows, a CSV report as the path of its file.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(INVENTORY_SUMMARY, version):
            return
        if fmt == readers.CSV:
            [file] = batch.collect()
            batch = readers.read_ledger_report(store.spark, file["path"], fmt)
        apply_report(store, project_ledger(batch), as_of, version, buckets)

    return apply_batch


def run_inventory_stream(spark: SparkSession, reports_dir: str, store: TableStore,
                         as_of: dt.date | str | None = None, seed_path: str | None = None,
                         checkpoint_dir: str | None = None, fmt: str = "parquet",
                         available_now: bool = True, buckets: int = SUMMARY_BUCKETS):
    """Start (or resume) the stream over ``reports_dir``.

    With ``available_now`` the stream processes every report present, one
    per step, and stops; the caller may start it again later with the same
    store and checkpoint to pick up new files. Otherwise the running query is
    returned. A report rewrites only those of the summary's ``buckets`` that
    it has pairs of. Progress lives in ``checkpoint_dir`` (by default inside the
    store), so a restart resumes after the last committed step.
    """
    _seed(store, seed_path)
    checkpoint_dir = checkpoint_dir or f"{store.root}/_checkpoints/inventory_stream"
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    if fmt == readers.CSV:
        # Exports order their columns freely, so the stream carries file paths and each file is read by its own header.
        reports = reader.format("binaryFile").schema(FILE_LISTING).load(reports_dir).select("path")
    else:
        reports = reader.format(fmt).schema(LEDGER_REPORT).load(reports_dir)
    writer = (
        reports.writeStream.foreachBatch(summary_batch_writer(store, as_of, fmt, buckets))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("inventory_summary_stream")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_summary(store: TableStore) -> DataFrame:
    """The latest committed summary, with dates."""
    return readers.summary_from_stored(store.read(INVENTORY_SUMMARY))
