"""Per-warehouse inventory summary from ledger snapshots, and its merge rules.

The ledger holds closing balances, not movements. An item's stock at a
warehouse is the balance of its last row; a fall in balance from one row to
the next is taken as an order. Rows of a pair are ordered by date (undated
rows last) and then by file order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.functions.dates import as_date_literal

PAIR = ["item_id", "warehouse_id"]
SUMMARY_COLUMNS = ["item_id", "warehouse_id", "current_stock", "last_order_date", "days_since_last_order"]


def _pair_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("item_id").isNotNull() & F.col("warehouse_id").isNotNull())


def current_stock(ledger: DataFrame) -> DataFrame:
    """Balance of each pair's last row (an undated row sorts last and wins)."""
    order = F.struct(F.col("ledger_date").isNull(), F.col("ledger_date"), F.col("seq"))
    return _pair_rows(ledger).groupBy(*PAIR).agg(F.max_by("balance", order).alias("current_stock"))


def _daily(ledger: DataFrame) -> DataFrame:
    """One row per pair and date with first/last balance and any fall inside the day.

    Falls between consecutive rows of one day are found by a window over
    that day's rows; falls across days compare a day's first balance with the
    previous day's last, in a window over the (few) day rows of each pair.
    """
    in_day = Window.partitionBy(*PAIR, "ledger_date").orderBy("seq")
    prev = F.lag("balance").over(in_day)
    marked = _pair_rows(ledger).withColumn("_fall", F.coalesce(F.col("balance") < prev, F.lit(False)))
    days = marked.groupBy(*PAIR, "ledger_date").agg(
        F.max("_fall").alias("_fell_within"),
        F.min_by("balance", "seq").alias("_first"),
        F.max_by("balance", "seq").alias("_last"),
    )
    across = Window.partitionBy(*PAIR).orderBy(F.col("ledger_date").asc_nulls_last())
    prev_last = F.lag("_last").over(across)
    return days.withColumn(
        "_fell", F.col("_fell_within") | F.coalesce(F.col("_first") < prev_last, F.lit(False))
    )


def _days_since(last: str, as_of: dt.date | str | None):
    return F.datediff(as_of_col(as_of), F.col(last)).cast("bigint")


def as_of_col(as_of: dt.date | str | None):
    return as_date_literal(as_of)


def last_depletion(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Latest dated fall per pair and the days from it to ``as_of`` (today by default)."""
    per_pair = _daily(ledger).groupBy(*PAIR).agg(
        F.max(F.when(F.col("_fell"), F.col("ledger_date"))).alias("last_order_date")
    )
    return per_pair.withColumn("days_since_last_order", _days_since("last_order_date", as_of))


def ledger_summary(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current stock and last depletion per pair, in one pass over the ledger."""
    order = F.struct(F.col("ledger_date").isNull(), F.col("ledger_date"))
    per_pair = _daily(ledger).groupBy(*PAIR).agg(
        F.max_by("_last", order).cast("bigint").alias("current_stock"),
        F.max(F.when(F.col("_fell"), F.col("ledger_date"))).alias("last_order_date"),
    )
    return per_pair.withColumn("days_since_last_order", _days_since("last_order_date", as_of)).select(*SUMMARY_COLUMNS)


def merge_summary(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep per pair the whole row with the greatest ``last_order_date``.

    A null date ranks above every date; between equal dates the new row
    wins. Stored values, days included, are kept as they were.
    """
    both = stored.select(*SUMMARY_COLUMNS).withColumn("_new", F.lit(False)).unionByName(
        new.select(*SUMMARY_COLUMNS).withColumn("_new", F.lit(True))
    )
    # Equal stored rows may go either way; the last two keys only make the choice repeatable.
    rank = F.struct(
        F.col("last_order_date").isNull(), F.col("last_order_date"), F.col("_new"),
        F.col("current_stock"), F.col("days_since_last_order"),
    )
    row = F.struct(*[F.col(c) for c in SUMMARY_COLUMNS[2:]])
    kept = both.groupBy(*PAIR).agg(F.max_by(row, rank).alias("_row"))
    return kept.select(*PAIR, *[F.col(f"_row.{c}").alias(c) for c in SUMMARY_COLUMNS[2:]])


def drop_zero_stock(summary: DataFrame) -> DataFrame:
    """Drop rows whose stock is exactly 0; null and negative stock stay."""
    return summary.where(~F.col("current_stock").eqNullSafe(F.lit(0)))


def upsert_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Old rows whose key is absent from ``new`` (null equals null), plus all new rows.

    Columns, keys included, are matched by name; one missing on a side is null there.
    """
    old, new = (side.withColumns({k: F.lit(None).cast(other.schema[k].dataType) for k in keys if k not in side.columns})
                for side, other in ((old, new), (new, old)))
    new_keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [old[k].eqNullSafe(new_keys[f"_k_{k}"]) for k in keys]
    kept = old.join(new_keys, cond, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def freshness_date(summary: DataFrame) -> DataFrame:
    """One row: the greatest non-null ``last_order_date``."""
    return summary.agg(F.max("last_order_date").alias("latest_date"))
