"""Secrets in texts, found once per distinct text and rule version.

Texts are content-addressed: a *blob* is the SHA-256 of a text. A ledger keeps
one row per scanned (blob, rule version) with the spans found there. A scan
takes only the pairs the ledger lacks, whatever number of documents or
historical versions share the text, and the findings are then joined back to
every document. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpilot.llm.tables import read
from stockpilot.sources.store import TableStore


class Rule(NamedTuple):
    """Non-overlapping matches of ``pattern``, kept if ``secret_group`` has ``least`` characters.

    ``hint``, if given, is text that every match contains: texts without it are not searched.
    """
    kind: str
    pattern: str
    secret_group: int = 0
    least: int = 1
    hint: str | None = None


#: Assignments of a password or key, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Private key blocks, signed web tokens and code-hosting tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", hint="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
    Rule("host_token", r"gh[opsur]_[A-Za-z0-9]{36,}", hint="gh"),
)
RULES = BASE_RULES + MORE_RULES
RULE_VERSION = "2"
#: Name of the stored ledger.
LEDGER = "secret_ledger"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """Per match: length of the text before it since the last match, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    secret = whole if rule.secret_group == 0 else F.regexp_extract_all("text", pattern, F.lit(rule.secret_group))
    found = F.transform(F.arrays_zip(whole.alias("whole"), secret.alias("secret")), lambda m, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("n"), F.get(gaps, i).alias("gap"), F.length(m["whole"]).alias("size"),
        (F.length(m["secret"]) >= rule.least).alias("counts")))
    return F.when(F.contains(F.col("text"), F.lit(rule.hint)), found) if rule.hint else found


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows (blob, rule_version, spans) of the texts that ``ledger`` has no row for at this version.

    ``spans`` are structs (start, rank, end, kind) in order of start and rule;
    positions are code points, the end exclusive. It is empty for a clean text.
    """
    blobs = docs.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == version).select("blob"), "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    nothing = F.array().cast("array<struct<kind:string,n:int,gap:int,size:int,counts:boolean>>")
    found = blobs.select("blob", F.explode_outer(F.flatten(F.array(
        *(F.coalesce(_matches(rule), nothing) for rule in rules)))).alias("m")).select("blob", "m.*")
    # Positions are running sums over one text's matches of one kind.
    so_far = Window.partitionBy("blob", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    rank = F.array_position(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("kind")).cast("int")
    span = F.struct((F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "end", "kind")
    return ends.groupBy("blob").agg(
        F.lit(version).alias("rule_version"), F.sort_array(F.collect_list(F.when(F.col("counts"), span))).alias("spans"))


def scan(docs: DataFrame, ledger: DataFrame | None = None, version: str = RULE_VERSION) -> DataFrame:
    """``docs`` with ``spans``, the secrets in each text; a null text has none.

    Only texts missing from ``ledger`` are scanned; to keep their findings for
    the next run, store the rows of ``scan_unseen``.
    """
    known = scan_unseen(docs, ledger, version=version)
    if ledger is not None:
        known = known.unionByName(ledger.where(F.col("rule_version") == version).select(known.columns))
    return _with_spans(docs, known)


def scan_stored(docs: DataFrame, store: TableStore, version: str = RULE_VERSION) -> DataFrame:
    """Like ``scan``, with the ledger kept in ``store``: texts that any earlier run scanned at this version are not scanned again."""
    ledger = store.append(LEDGER, scan_unseen(docs, store.read(LEDGER), version=version))
    # Two runs at once may both have scanned a text, with the same result.
    known = ledger.where(F.col("rule_version") == version).groupBy("blob").agg(F.first("spans").alias("spans"))
    return _with_spans(docs, known)


def _with_spans(docs: DataFrame, known: DataFrame) -> DataFrame:
    keyed = docs.drop("spans").withColumn("_blob", blob_id(F.col("text")))
    return keyed.join(known.select(F.col("blob").alias("_blob"), "spans"), "_blob", "left").drop("_blob")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def redact(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mask``; overlapping secrets become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    cut = F.aggregate("spans", start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["kept"]).otherwise(
            F.concat(a["kept"], F.array(F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"])))).alias("kept")),
        lambda a: F.array_join(F.concat(a["kept"], F.array(F.substring(F.col("text"), a["at"] + 1, F.length("text")))), mask))
    return scanned.withColumn("text", F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))).drop("spans")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, with the secrets in ``text`` masked."""
    aside = docs.withColumnRenamed("spans", "_own_spans")
    return redact(scan(aside)).withColumnRenamed("_own_spans", "spans").select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts per base kind, a checksum of the base spans, and all spans.

    Runs that share ``store_dir`` share a ledger, so each scans only texts that are new.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_stored(docs, TableStore.for_run(spark, store_dir)).select("doc_id", "spans")
    base = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id", *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(_of_kinds(*base)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
