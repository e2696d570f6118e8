"""CSV files read by many tasks each, although quoted fields may hold line breaks.

A file is read in splits, and whether a line begins a record depends on the
quotes before it, which may stand in an earlier split. A first pass counts, per
split, the lines that would begin a record if the split began outside or inside
a quoted field. From these counts follow the state and the number of records at
each border, so a second pass can number every record by itself. Only records of
several lines are brought together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How fields are written: in double quotes, which are doubled inside.
OPTIONS = {"escape": '"'}

# The rest of a quoted field, up to its closing quote.
_QUOTED_REST = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')


_COUNTS = {
    "path": pa.string(), "start": pa.int64(), "outside": pa.int64(), "outside_open": pa.bool_(), "outside_broken": pa.bool_(),
    "inside": pa.int64(), "inside_open": pa.bool_(), "inside_broken": pa.bool_()}
_COUNTED = ("path string, start long, outside long, outside_open boolean, outside_broken boolean, "
            "inside long, inside_open boolean, inside_broken boolean")


class Border(NamedTuple):
    """What lies before a split: the number of its file, records begun, and whether a quoted field is open."""
    file_no: int
    records: int
    quoted: bool


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start.

    Only a quote at the start of a field opens one; others are plain text.
    """
    at = 0
    if not quoted and line.startswith('"'):
        quoted, at = True, 1
    while True:
        if quoted:
            rest = _QUOTED_REST.match(line, at)
            if rest is None:
                return True
            at = rest.end()
        at = line.find(",", at) + 1
        if not at:
            return False
        quoted = line.startswith('"', at)
        at += quoted


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[str]]]:
    """Per stretch of lines from one split: the split and the lines."""
    for batch in batches:
        paths, starts, lines = (column.to_pylist() for column in batch.columns)
        at = 0
        while at < len(lines):
            split, end = (paths[at], starts[at]), at + 1
            while end < len(lines) and starts[end] == split[1] and paths[end] == split[0]:
                end += 1
            yield split, lines[at:end]
            at = end


def _count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # For a split that starts outside and inside a quoted field: records begun, whether its end is inside one, and whether any line's end is.
    found: dict[tuple[str, int], list[list]] = {}
    for split, lines in _runs(batches):
        for state in found.setdefault(split, [[0, False, False], [0, True, True]]):
            records, quoted, broken = state
            for line in lines:
                records += line != "" and not quoted
                if '"' in line:
                    quoted = ends_quoted(line, quoted)
                    broken |= quoted
            state[:] = records, quoted, broken
    rows = [(*split, *outside, *inside) for split, (outside, inside) in found.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(_COUNTS)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.values(), strict=True)], list(_COUNTS))


def borders(spark: SparkSession, path: str) -> tuple[list[str], dict[tuple[str, int], Border], bool]:
    """The files at ``path`` by name, what lies before each split, and whether any record has several lines.

    There are as many splits as Spark plans tasks for.
    """
    counted = _lines(spark, path).mapInArrow(_count_records, _COUNTED).collect()
    files = sorted({row.path for row in counted}, key=unquote)
    numbers = {name: i for i, name in enumerate(files, 1)}
    found, last, several = {}, Border(0, 0, False), False
    for row in sorted(counted, key=lambda row: (numbers[row.path], row.start)):
        if last.file_no != numbers[row.path]:
            _refuse_open(files, last)
            last = Border(numbers[row.path], 0, False)
        found[row.path, row.start] = last
        begun, quoted = (row.inside, row.inside_open) if last.quoted else (row.outside, row.outside_open)
        several |= row.inside_broken if last.quoted else row.outside_broken
        last = Border(last.file_no, last.records + begun, quoted)
    _refuse_open(files, last)
    return files, found, several


def _refuse_open(files: list[str], end: Border) -> None:
    if end.quoted:
        raise ValueError(f"{files[end.file_no - 1]} ends inside a quoted field, so its last lines cannot be told apart")


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The files at ``path``, sorted by name, and (file_no, line_no, record) of all their records.

    Files are numbered from 1, and so are the lines after each header, which is
    line 0; a record is one line however many line breaks its fields hold.
    Both numbers depend only on names and on places in a file. Empty lines
    between records are skipped. Only where a record has several lines are the
    files read once more, to bring these together.
    """
    files, known, several = borders(spark, path)
    sent = spark.sparkContext.broadcast(known)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple[str, int], tuple[int, bool]] = {}
        for split, lines in _runs(batches):
            border = sent.value[split]
            records, quoted = state.get(split, (border.records, border.quoted))
            numbers, whole = [], []
            for line in lines:
                records += line != "" and not quoted
                numbers.append(records - 1 if line or quoted else None)
                after = ends_quoted(line, quoted) if '"' in line else quoted
                whole.append(not quoted and not after)
                quoted = after
            state[split] = records, quoted
            n = len(lines)
            columns = [pa.array([border.file_no] * n, pa.int32()), pa.array(numbers, pa.int64()), pa.array([split[1]] * n, pa.int64()), pa.array(whole), pa.array(lines)]
            yield pa.RecordBatch.from_arrays(columns, ["file_no", "line_no", "start", "whole", "record"])

    numbered = _lines(spark, path).mapInArrow(number, "file_no int, line_no long, start long, whole boolean, record string").where("line_no is not null")
    if not several:
        return files, numbered.select("file_no", "line_no", "record")
    # The place of a line within its split, to put the lines of a record in order.
    placed = numbered.withColumn("place", F.monotonically_increasing_id())
    joined = placed.where("not whole").groupBy("file_no", "line_no").agg(F.array_sort(F.collect_list(F.struct("start", "place", "record"))).alias("lines"))
    joined = joined.select("file_no", "line_no", F.array_join("lines.record", "\n").alias("record"))
    return files, numbered.where("whole").select("file_no", "line_no", "record").unionByName(joined)


def read_fields(spark: SparkSession, path: str) -> list[tuple[list[str], dict[int, str], DataFrame]]:
    """Per header that occurs: its column names, the files with it by number, and (file_no, line_no, fields) of their lines.

    ``fields`` is an array of text, null for an empty field or one that a
    short line lacks. Files with one header are read together.
    """
    files, records = read_records(spark, path)
    headers: dict[str, list[int]] = {}
    for row in records.where("line_no = 0").collect():
        headers.setdefault(row.record, []).append(row.file_no)
    found = []
    for header, numbers in sorted(headers.items(), key=lambda item: min(item[1])):
        names = spark.range(1).select(F.from_csv(F.lit(header), _schema(header.count(",") + 1), OPTIONS).alias("h")).select("h.*").first()
        names = [name or "" for name in names]
        while names and not names[-1]:
            names.pop()
        fields = F.from_csv("record", _schema(len(names)), OPTIONS)
        own = records.where("line_no > 0")
        if len(headers) > 1:
            own = own.where(F.col("file_no").isin(numbers))
        lines = own.withColumn("f", fields).select("file_no", "line_no", F.array(*(F.col(f"f.c{i}") for i in range(len(names)))).alias("fields"))
        found.append((names, {n: files[n - 1] for n in numbers}, lines))
    return found


def _schema(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))
