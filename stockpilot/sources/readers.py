"""Readers of report exports and stored tables, each against a declared schema.

Reports are read whole and typed leniently: a value that does not parse
becomes null instead of failing the run, since exports are hand-edited and
arrive with blanks, ``N/A`` and mixed date formats.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.functions.dates import ISO_DATE, day_first_votes, export_date, leading_iso_date
from stockpilot.functions.text import digits_to_long, lenient_long
from stockpilot.sources import schemas
from stockpilot.sources.csv_records import read_fields
from stockpilot.sources.store import HadoopFiles

PARQUET = "parquet"
CSV = "csv"

# Report header names whose column name is not simply the header in snake case.
REPORT_ALIASES = {
    "date": "ledger_date",
    "ending_warehouse_balance": "ending_balance",
    "starting_warehouse_balance": "starting_balance",
    "amazon_order_id": "order_id",
}

# Ledger columns without which there would be no stock anywhere.
LEDGER_REQUIRED = ("ledger_date", "asin", "location", "ending_balance")
# Sales columns that every forecast needs.
SHIPMENT_REQUIRED = ("customer_shipment_date", "asin", "quantity", "product_amount", "fc", "shipment_to_postal_code")


def _snake(name: str) -> str:
    """Report header -> column name: ``Customer Shipment Date`` -> ``customer_shipment_date``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = PARQUET,
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read a table or report export into exactly the columns of ``schema``.

    Parquet columns are cast to the declared types; CSV is read as by
    ``read_export``. Columns absent from the input are null, unless they are
    ``required``.
    """
    if fmt == CSV:
        return read_export(spark, path, schema, required).select(schema.names)
    if fmt != PARQUET:
        raise ValueError(f"unsupported report format {fmt!r}")
    raw = spark.read.parquet(path)
    by_name = _by_name(raw.columns, path, required)
    return raw.select(*[
        (F.col(f"`{raw.columns[by_name[field.name]]}`") if field.name in by_name else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schema.fields])


def _by_name(headers: list[str], path: str, required: tuple[str, ...]) -> dict[str, int]:
    """The place of each column; ``path`` is named if one that is required is not there."""
    found: dict[str, int] = {}
    for i, header in enumerate(headers):
        name = _snake(header)
        found.setdefault(REPORT_ALIASES.get(name, name), i)
    if missing := [name for name in required if name not in found]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return found


def read_export(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Lines of CSV exports with the columns of ``schema``, and ``report_no``, ``line_no`` and ``date_text``.

    Each file has its own header, matched to column names whatever its case
    and spacing. Values are typed leniently: one that does not parse becomes
    null. Files are numbered by name and lines by their place, from 1, unless
    the schema and the file have a ``line_no`` of their own.

    Dates may be written in any form that ``export_date`` reads. Whether dates
    in digits have the day first is told by those of the file that can be read
    one way only; without any, the month comes first. ``date_text`` is the
    first date column as written. A file whose required dates all fail to read
    is refused, since its lines would count for nothing.
    """
    parts = []
    for headers, files, lines in read_fields(spark, path):
        by_name = _by_name(headers, next(iter(files.values())), required)
        text = {name: F.get("fields", F.lit(i)) for name, i in by_name.items()}
        dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType) and f.name in text]
        if dates:
            lines = _with_date_order(lines, text[dates[0]], files, dates[0] in required)
        else:
            lines = lines.withColumn("day_first", F.lit(False))
        columns = [_parsed(text[f.name], f.dataType).alias(f.name) if f.name in text else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in schema.fields if f.name not in ("report_no", "line_no", "date_text")]
        own = text.get("line_no") if "line_no" in schema.names else None
        line_no = F.col("line_no") if own is None else lenient_long(own)
        parts.append(lines.select(
            F.col("file_no").cast("long").alias("report_no"), line_no.alias("line_no"),
            (text[dates[0]] if dates else F.lit(None).cast("string")).alias("date_text"), *columns))
    if not parts:
        raise ValueError(f"no report lines at {path}")
    return reduce(DataFrame.unionByName, parts)


def _with_date_order(lines: DataFrame, text: Column, files: dict[int, str], required: bool) -> DataFrame:
    """``lines`` with ``day_first``, one answer per file."""
    readable = F.coalesce(export_date(text, F.lit(True)), export_date(text, F.lit(False)))
    votes = lines.groupBy("file_no").agg(
        (F.sum(day_first_votes(text)) > 0).alias("day_first"), F.count(F.when(F.trim(text) != "", 1)).alias("written"), F.count(readable).alias("read")).collect()
    for row in votes:
        if required and row["written"] and not row["read"]:
            raise ValueError(f"none of the dates in {files[row['file_no']]} can be read")
    # One entry per file, of which the driver keeps a list anyway.
    day_first = [row["file_no"] for row in votes if row["day_first"]]
    return lines.withColumn("day_first", F.col("file_no").isin(day_first) if day_first else F.lit(False))


def _parsed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return export_date(text, F.col("day_first"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return lenient_long(text).cast(dtype)
    return F.trim(text).try_cast(dtype)


def read_shipment_history(spark: SparkSession, path: str, fmt: str = PARQUET) -> DataFrame:
    return read_typed(spark, path, schemas.SHIPMENT_HISTORY, fmt)


def read_shipment_report(spark: SparkSession, path: str, fmt: str = PARQUET) -> DataFrame:
    """A raw shipment report, with the export's own column names."""
    return read_typed(spark, path, schemas.SHIPMENT_REPORT, fmt, SHIPMENT_REQUIRED)


def read_ledger_report(spark: SparkSession, path: str, fmt: str = PARQUET) -> DataFrame:
    """Ledger report rows; ``entry_id`` carries the order in which later lines override earlier ones.

    A report export without an ``entry_id`` column gets one that grows with
    the file's name and then the line's place in the file.
    """
    if fmt != CSV:
        return read_typed(spark, path, schemas.LEDGER_REPORT, fmt, LEDGER_REQUIRED)
    lines = read_export(spark, path, schemas.LEDGER_REPORT, LEDGER_REQUIRED)
    place = F.col("report_no") * F.lit(1 << 40) + F.col("line_no")
    return lines.withColumn("entry_id", F.coalesce("entry_id", place)).select(schemas.LEDGER_REPORT.names)


def read_warehouses(spark: SparkSession, path: str, fmt: str = PARQUET) -> DataFrame:
    return read_typed(spark, path, schemas.WAREHOUSES, fmt)


def read_postal_points(spark: SparkSession, path: str, fmt: str = PARQUET) -> DataFrame:
    return read_typed(spark, path, schemas.POSTAL_POINTS, fmt)


def read_cluster_map(spark: SparkSession, path: str) -> DataFrame:
    """The wide cluster table: ``cluster``, ``seq`` and any member columns.

    The member columns have no fixed count or names, so every column other
    than the cluster name and ``seq`` is read as a member cell.
    """
    raw = spark.read.parquet(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    members = [c for c in raw.columns if c not in ("cluster", "seq")]
    return raw.select(
        F.col("cluster").cast("string").alias("cluster"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in members],
        F.col("seq").cast("bigint").alias("seq"),
    )


def load_shipment_upload(report: DataFrame) -> DataFrame:
    """Type a raw shipment report as shipment lines with computed sales.

    Columns are renamed to the forecast's names, the eight descriptive report
    columns are dropped, the shipment date keeps its local calendar day,
    postal codes that are not plain digits become null, and
    ``sales = quantity * product_amount`` exactly. No row is removed.
    """
    amount = F.col("product_amount").cast(schemas.AMOUNT)
    quantity = F.col("quantity").cast("bigint")
    return report.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        leading_iso_date("customer_shipment_date").alias("ship_date"),
        F.col("asin").alias("item_id"),
        quantity.alias("quantity"),
        amount.alias("product_amount"),
        F.col("fc").alias("warehouse_id"),
        digits_to_long("shipment_to_postal_code").alias("postal_code"),
        (quantity.cast("decimal(20,0)") * amount).cast(schemas.SALES).alias("sales"),
    )


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored shipment history, dropping empty rows and then empty columns.

    A row is empty when every column but ``row_no`` is null; ``row_no``
    always stays.
    """
    return read_table(spark, path, keep=("row_no",))


def read_table(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read a stored table whole, without empty rows and then without empty columns.

    Column names are trimmed. A row is empty when every column outside
    ``keep`` is null. After those rows are gone, any column null in every
    remaining row is dropped (``keep`` columns always stay). One pass over
    the table counts the non-null values of every column.
    """
    raw = spark.read.parquet(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    payload = [c for c in raw.columns if c not in keep]
    if payload:
        kept = raw.dropna(how="all", subset=payload)
    else:
        kept = raw
    counts = kept.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in payload]).first()
    filled = [c for c in kept.columns if c in keep or (counts is not None and counts[c] > 0)]
    return kept.select(*[F.col(f"`{c}`") for c in filled])


def read_summary_or_empty(spark: SparkSession, path: str | None) -> DataFrame:
    """The stored inventory summary with its five declared columns.

    The stored date text becomes a date (blank or invalid text gives null).
    Extra stored columns are dropped and missing declared ones are null. Only
    a table that does not exist reads as empty; any other failure is raised.
    """
    if path is None or not HadoopFiles(spark).exists(path):
        return spark.createDataFrame([], schemas.SUMMARY)
    return summary_from_stored(spark.read.parquet(path))


def summary_from_stored(raw: DataFrame) -> DataFrame:
    """Bring a stored summary (text dates, any extra columns) to the summary schema."""
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    present = set(raw.columns)
    cols = []
    for field in schemas.SUMMARY.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "last_order_date":
            text = F.col(field.name).cast("string")
            cols.append(F.try_to_date(text, ISO_DATE).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
