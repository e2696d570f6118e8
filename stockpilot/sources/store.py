"""A folder of versioned Parquet tables: the forecast's stored state.

Plain Parquet has no atomic replace, so a table is a folder of numbered
versions. Data goes to a fresh folder first; a version then comes into being
with one small file that names all data folders it consists of. So a version
can share data with the one before it: rows are appended, or a few buckets
replaced, without writing the rest again, and a failed or lost write is never
seen.

The naming file lies in a folder that is renamed into place. No file system
puts one folder over another that holds something, so of several writers only
one makes a version; the others start again from it. This needs a file system
whose renames are atomic, such as HDFS; object stores need a committer that
makes them so.

The store lives on a file system every executor can reach. When no root is
given it is a fresh folder under the session's ``spark.checkpoint.dir``, the
shared folder the cluster names for recoverable state.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v="
_BUCKET = "_bucket"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, named by ``spark.checkpoint.dir``.

    A session in local mode without the setting gets a fresh temporary folder
    (there is only one machine); on a cluster the setting is required.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured is None and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach "
                "(for example on HDFS or object storage) so that jobs can store tables and "
                "cut lineage there"
            )
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="stockpilot-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that nothing before it is computed again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


class HadoopFiles:
    """File-system calls through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def list_dirs(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]

    def mkdirs(self, path: str) -> None:
        fs, jpath = self._fs(path)
        fs.mkdirs(jpath)

    def write_text(self, path: str, text: str) -> None:
        fs, jpath = self._fs(path)
        out = fs.create(jpath, False)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, path: str) -> str | None:
        """The content of a small file, or None if there is none."""
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def rename(self, path: str, target: str) -> None:
        """Put a folder in place of ``target``, or inside it if that is there and not empty."""
        fs, jpath = self._fs(path)
        fs.rename(jpath, self._jvm.org.apache.hadoop.fs.Path(target))

    def remove(self, path: str) -> None:
        """Remove a folder; callers pass only folders that they made themselves."""
        fs, jpath = self._fs(path)
        fs.delete(jpath, True)


class Content(NamedTuple):
    """What a version consists of: data folders below the table's, by bucket (null: any), and how rows were dealt to buckets."""
    schema: T.StructType
    folders: list[tuple[int | None, str]]
    keys: list[str]
    buckets: int


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFiles(spark)
        self._written: dict[str, set[str]] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """The store at ``root``, or a fresh one under the shared folder."""
        if root is None:
            root = f"{shared_dir(spark)}/stockpilot-store/run-{uuid.uuid4().hex}"
        return cls(spark, root)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commit_dir(self, name: str, version: int) -> str:
        """The folder whose ``files.json`` makes the version."""
        return f"{self.table_dir(name)}/{_VERSION_PREFIX}{version}/commit"

    def _versions(self, name: str) -> list[int]:
        """All versions begun, committed or not, oldest first."""
        entries = self.fs.list_dirs(self.table_dir(name))
        numbers = (e.removeprefix(_VERSION_PREFIX) for e in entries if e.startswith(_VERSION_PREFIX))
        return sorted(int(n) for n in numbers if n.isdigit())

    def committed_versions(self, name: str) -> list[int]:
        return [v for v in self._versions(name) if self.is_committed(name, v)]

    def latest_version(self, name: str, below: int | None = None) -> int | None:
        """The newest committed version (under ``below``); older ones are not looked into."""
        newest_first = (v for v in reversed(self._versions(name)) if below is None or v < below)
        return next((v for v in newest_first if self.is_committed(name, v)), None)

    def is_committed(self, name: str, version: int) -> bool:
        return self.fs.exists(f"{self.commit_dir(name, version)}/files.json")

    def content(self, name: str, version: int) -> Content | None:
        """What a version consists of; None if it was never committed."""
        text = self.fs.read_text(f"{self.commit_dir(name, version)}/files.json")
        if text is None:
            return None
        found = json.loads(text)
        return Content(T.StructType.fromJson(found["schema"]), [tuple(f) for f in found["folders"]], found["keys"], found["buckets"])

    def _commit(self, name: str, version: int, content: Content) -> bool:
        """Make the version, unless another writer has made it."""
        own = uuid.uuid4().hex
        folder = f"{self.table_dir(name)}/{_VERSION_PREFIX}{version}/c-{own}"
        found = content._asdict() | {"schema": content.schema.jsonValue(), "writer": own}
        self.fs.write_text(f"{folder}/files.json", json.dumps(found))
        self.fs.rename(folder, self.commit_dir(name, version))
        return json.loads(self.fs.read_text(f"{self.commit_dir(name, version)}/files.json"))["writer"] == own

    def _write(self, name: str, df: DataFrame, version: int, keys: list[str] = (), buckets: int = 0) -> Content:
        """Write ``df`` to a fresh folder, which no reader sees before it is part of a version."""
        folder = f"{_VERSION_PREFIX}{version}/a-{uuid.uuid4().hex}"
        path = f"{self.table_dir(name)}/{folder}"
        self._written.setdefault(name, set()).add(folder)
        if not buckets:
            df.write.parquet(path)
            return Content(df.schema, [(None, folder)], [], 0)
        dealt = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        dealt.repartition(_BUCKET).sortWithinPartitions(_BUCKET, *keys).write.partitionBy(_BUCKET).parquet(path)
        made = [(int(d.removeprefix(f"{_BUCKET}=")), f"{folder}/{d}") for d in self.fs.list_dirs(path) if d.startswith(f"{_BUCKET}=")]
        return Content(df.schema, made, list(keys), buckets)

    def _frame(self, name: str, content: Content, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or content.schema
        if not content.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.table_dir(name)}/{folder}" for _, folder in content.folders))

    def _change(self, name: str, make: Callable[[Content | None, int], Content], version: int | None = None, base: int | None = None) -> DataFrame:
        """Commit what ``make`` gives for the version before; if another writer is faster, make it anew from theirs.

        A given ``version`` is made from ``base`` and only once: later calls change nothing.
        """
        while True:
            latest = self.latest_version(name) if version is None else base
            number = (0 if latest is None else latest + 1) if version is None else version
            if version is not None and self.is_committed(name, version):
                return self.read(name, version=version)
            made = make(None if latest is None else self.content(name, latest), number)
            if self._commit(name, number, made):
                return self._frame(name, made)

    def overwrite(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table with ``df`` as a new version and read it back."""
        written: list[Content] = []

        def make(_: Content | None, number: int) -> Content:
            # Data written once serves whichever version it becomes.
            return written[0] if written else written.append(self._write(name, df, number)) or written[0]

        return self._change(name, make, version)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` under the table's columns, without writing the others again.

        Columns that the table lacks are dropped, and those missing in ``df``
        are null. A missing or empty table takes ``df`` with its own columns.
        """
        def make(old: Content | None, number: int) -> Content:
            if old is None or self._frame(name, old).isEmpty():
                return self._write(name, df, number)
            aligned = df.select(*(
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in old.schema))
            added = self._write(name, aligned, number)
            return Content(old.schema, old.folders + added.folders, [], 0)

        return self._change(name, make)

    def merge(self, name: str, df: DataFrame, keys: list[str], combine: Callable[[DataFrame, DataFrame], DataFrame],
              buckets: int, version: int | None = None, base: int | None = None) -> DataFrame:
        """Replace the buckets of rows that ``df`` has keys in by ``combine(stored, df)``.

        Rows are dealt to ``buckets`` by a hash of their keys, and all other
        buckets stay as they are stored. ``combine`` must treat each key by
        itself. If it changes the columns, or the table was dealt in another
        way before, all rows are written again. A missing table counts as
        empty with the columns of ``df``.
        """
        touched = {row[0] for row in df.select(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).distinct().collect()}

        def make(old: Content | None, number: int) -> Content:
            old = old or Content(df.schema, [], list(keys), buckets)
            if (old.keys, old.buckets) == (list(keys), buckets) and df.select(keys).dtypes == [(k, old.schema[k].dataType.simpleString()) for k in keys]:
                stay = [(bucket, folder) for bucket, folder in old.folders if bucket not in touched]
                replaced = old._replace(folders=[f for f in old.folders if f not in stay])
                made = combine(self._frame(name, replaced), df)
                if not stay or made.schema.simpleString() == old.schema.simpleString():
                    new = self._write(name, made, number, keys, buckets)
                    return new._replace(folders=stay + new.folders)
            return self._write(name, combine(self._frame(name, old), df), number, keys, buckets)

        return self._change(name, make, version, base)

    def remove_replaced(self, name: str) -> int:
        """Remove the data that this object wrote and the latest version has no use for; returns the number of folders.

        Earlier versions made of it can then no longer be read. What other runs wrote is left alone.
        """
        latest = self.latest_version(name)
        used = {folder for _, folder in self.content(name, latest).folders} if latest is not None else set()
        idle = {f for f in self._written.get(name, ()) if not any(u == f or u.startswith(f"{f}/") for u in used)}
        for folder in idle:
            self.fs.remove(f"{self.table_dir(name)}/{folder}")
        self._written[name] = self._written.get(name, set()) - idle
        return len(idle)

    def read(self, name: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The latest committed version (or the given one); None when absent."""
        version = self.latest_version(name) if version is None else version
        content = None if version is None else self.content(name, version)
        return None if content is None else self._frame(name, content, schema)
