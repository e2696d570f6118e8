"""CSV exports read in many splits, with line breaks in quotes and dates in several formats."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from stockpilot.sources import csv_records, readers

HEAD = ["Date", "ASIN", "Location", "Ending Warehouse Balance", "Title"]


def write(folder: str, name: str, rows: list[list], ends: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        csv.writer(out, lineterminator=ends).writerows(rows)


@pytest.fixture(params=[100, 1000, 10**8])
def split_bytes(spark, request):
    """Files are read in splits of that size."""
    for key, value in (("maxPartitionBytes", request.param), ("openCostInBytes", 0)):
        spark.conf.set(f"spark.sql.files.{key}", str(value))
    yield request.param
    for key in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")


def test_only_a_quote_at_the_start_of_a_field_opens_it():
    for line, outside, inside in [
        ('24" screen,5', False, False), ('a,"b', True, False), ('a,"b""', True, False), ('"a","b",c', False, False), ('","', False, True), ('x""', False, True), ("", False, True),
    ]:
        assert (csv_records.ends_quoted(line, False), csv_records.ends_quoted(line, True)) == (outside, inside), line


def test_unclosed_quote_is_refused(spark, scratch):
    os.makedirs(f"{scratch}/r")
    with open(f"{scratch}/r/a.csv", "w") as out:
        out.write(",".join(HEAD) + '\n2025-07-01,I,W,5,"open\n2025-07-01,I,W,6,x\n')
    with pytest.raises(ValueError, match="a.csv"):
        readers.read_ledger_report(spark, f"{scratch}/r", readers.CSV)


def test_file_without_a_readable_date_is_refused(spark, scratch):
    write(f"{scratch}/r", "a.csv", [HEAD, ["yesterday", "I", "W", 5, "t"]])
    with pytest.raises(ValueError, match="a.csv"):
        readers.read_ledger_report(spark, f"{scratch}/r", readers.CSV)


@pytest.mark.parametrize(("title", "scans"), [("one line", 1), ("two\nlines", 2)])
def test_files_are_read_once_more_only_for_records_of_several_lines(spark, scratch, title, scans):
    write(f"{scratch}/r", "a.csv", [HEAD, *(["2025-07-01", f"I{i}", "W", i, title] for i in range(5))])
    _, records = csv_records.read_records(spark, f"{scratch}/r")
    assert records._jdf.queryExecution().executedPlan().toString().count("FileScan text") == scans
    assert sorted(r.line_no for r in records.collect()) == list(range(6))
