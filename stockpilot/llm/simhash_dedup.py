"""Near-duplicate documents by SimHash and pigeonring filtering.

A fingerprint has one bit per bit position that is set in over half of the
hashes of the document's word shingles. Fingerprints link when they differ in
at most two bits, and linked documents form a class.

Candidates come from a ring of five bit segments. If two fingerprints differ
in at most two bits, there is a segment from which on every chain of
consecutive segments differs by no more than its share of the two bits: 0 over
one or two segments, 1 over three or four. So both fingerprints have two equal
neighbouring segments, which is the join key, and most pairs that share only
that are dropped by the longer chains before their full distance is taken.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.components import connected_components
from stockpilot.llm.tables import map_slices, read
from stockpilot.sources.store import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Widths of the ring's segments, from the lowest bit on.
SEGMENTS = (13, 13, 13, 13, 12)
#: Buckets with more fingerprints are linked through neighbours in place of pairs.
PAIR_BUCKET = 64
_HASHES_AT_ONCE = 100_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    words = min(words, len(found))
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _HASHES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles[at:at + _HASHES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; a null text has no words."""
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda: lambda ids, texts: (ids, [fingerprint(t or "", words) for t in texts]), "doc_id long, fp long")


def _mask(segment: int) -> int:
    segment %= len(SEGMENTS)
    return ((1 << SEGMENTS[segment]) - 1) << sum(SEGMENTS[:segment])


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _chains(n: int) -> Column:
    """By ring position: the mask of ``n`` consecutive segments."""
    return F.array(*(_signed(sum(_mask(i + j) for j in range(n))) for i in range(len(SEGMENTS))))


def links(fps: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``fp`` within two bits of each other.

    Within a bucket of more than ``PAIR_BUCKET`` fingerprints no pairs are
    formed: two fingerprints at most two bits apart are both within one bit of
    a third value, so each gives its values one bit away, and the at most 65
    that meet at a value are linked. Both ways find every link.
    """
    chains = fps.select("fp", F.posexplode(F.transform(_chains(2), lambda mask: F.col("fp").bitwiseAND(mask))).alias("ring", "key"))
    sizes = chains.groupBy("ring", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(chains.join(sizes, ["ring", "key"]))

    few = shared.where(F.col("n") <= PAIR_BUCKET)
    pairs = few.select("ring", "key", F.col("fp").alias("a")).join(few.select("ring", "key", F.col("fp").alias("b")), ["ring", "key"])
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(segments: int, bits: int) -> Column:
        return F.bit_count(differ.bitwiseAND(F.get(_chains(segments), F.col("ring")))) <= bits

    near = pairs.where("a < b").where(within(3, 1) & within(4, 1)).where(F.bit_count(differ) <= MAX_BITS).select("a", "b")

    many = shared.where(F.col("n") > PAIR_BUCKET).repartition("fp")
    one_off = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    free = F.filter(one_off, lambda bit: bit.bitwiseAND(F.get(_chains(2), F.col("ring"))) == 0)
    around = F.concat(F.array(F.col("fp")), F.transform(free, lambda bit: F.col("fp").bitwiseXOR(bit)))
    meeting = (many.select("fp", F.explode(around).alias("at")).groupBy("at")
               .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))
    met = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return near.unionByName(met)


def classes(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp, component_id) per row: the class is named by its smallest id.

    Copies share a fingerprint, so only distinct fingerprints are compared. A
    class whose rows all lack an id has a null name.
    """
    marked = checkpointed(fingerprints(docs, words))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fp")))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = checkpointed(rooted.join(named, "root").select("fp", "component_id"))
    return marked.join(names, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays.

    Repeated rows of one id become one row; rows without an id cannot be told apart and stay.
    """
    first = classes(docs.where("doc_id is not null"), words).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = classes(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
