"""Report filters, filter choices and downloadable report sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.operators.ranking import global_running


def filter_report(df: DataFrame, **choices: list[str] | None) -> DataFrame:
    """AND of exact IN-lists, one per column; an empty or missing list filters nothing."""
    out = df
    for column, values in choices.items():
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out


def distinct_values(sources: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct non-null values of report fields, numbered in code point order.

    ``sources`` maps a report name to its rows and the fields offered as
    filters. ``position`` counts from 1 within each (report, field).
    """
    parts = []
    for report, (df, fields) in sources.items():
        for field in fields:
            parts.append(
                df.select(F.lit(report).alias("report"), F.lit(field).alias("field"), F.col(field).cast("string").alias("value"))
            )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.where(F.col("value").isNotNull()).distinct()
    ranked = global_running(values, [F.col("report"), F.col("field"), F.col("value")], position_col="_g")
    starts = ranked.groupBy("report", "field").agg(F.min("_g").alias("_start"))
    return ranked.join(F.broadcast(starts), ["report", "field"]).select(
        "report", "field", "value", (F.col("_g") - F.col("_start") + 1).cast("bigint").alias("position")
    )


def export_reports(reports: dict[str, DataFrame], path: str) -> list[str]:
    """Write several reports into one gzip-compressed CSV set, one folder per report.

    Each report becomes a ``report=<name>`` folder with a header row; dates
    are written as ``yyyy-MM-dd`` text, blank when null. Text is written
    exactly, surrounding spaces included. ``path`` must not exist yet.
    Returns the names of the date columns.
    """
    tagged = None
    dates = [c for df in reports.values() for c, t in df.dtypes if t == "date"]
    for name, df in reports.items():
        cols = [
            F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit("")).alias(c)
            if t == "date" else F.col(c)
            for c, t in df.dtypes
        ]
        part = df.select(F.lit(name).alias("report"), *cols)
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    (
        tagged.write.partitionBy("report")
        .option("header", True)
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return sorted(set(dates))


def read_report_set(spark: SparkSession, path: str, schema, date_columns: list[str] = ()) -> DataFrame:
    """Read back a report set written by ``export_reports`` with its declared columns.

    Blank date text is read as blank, not null.
    """
    df = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
    for c in date_columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return df
