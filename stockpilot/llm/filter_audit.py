"""How the filters of a corpus overlap, for every order in which they can run.

Each filter keeps posting lists: the ids of the documents that fail it, sorted,
per part of the corpus and range of ids. One merge over the lists of a range,
which gallops through stretches that a single list has to itself, gives the
number of documents in every union and difference of the lists. Those numbers
add up over ranges, and the effect of each filter in each order follows from
them without looking at a document again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import map_slices, read
from stockpilot.sources.store import checkpointed

FILTERS = "ABCDE"
MIN_WORDS = 100
#: Percent of a text's words that must be distinct, and of its characters that may be capitals.
MIN_DISTINCT = 80
MAX_CAPITALS = 10
SYMBOLS = b"#$%&*|"
#: Ids per range, which bounds the lists that one merge holds.
RANGE_IDS = 1 << 16

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Lists of a range beside those of the filters: good and toxic documents, and all of the part.
_GOOD, _TOXIC, _ALL = (len(FILTERS) + i for i in range(3))


def failed(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    raw = text.encode()
    words = raw.split()
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
            | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > MAX_CAPITALS * len(text)) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def gallop(ids: list[int], start: int, bound: int) -> int:
    """The first place from ``start`` on whose id is at least ``bound``, by steps that double."""
    step, low = 1, start
    while start + step < len(ids) and ids[start + step] < bound:
        low, step = start + step, step * 2
    return bisect_left(ids, bound, low, min(start + step, len(ids)))


def overlaps(lists: list[list[int]]) -> dict[int, int]:
    """How many ids are in exactly the lists of each combination (bit i: ``lists[i]``); the lists are sorted, without repeats."""
    found: Counter[int] = Counter()
    at = {i: 0 for i, ids in enumerate(lists) if ids}
    while at:
        heads = {i: lists[i][place] for i, place in at.items()}
        least = min(heads.values())
        first = [i for i, head in heads.items() if head == least]
        if len(first) == 1:
            [i] = first
            others = [head for head in heads.values() if head != least]
            end = gallop(lists[i], at[i], min(others)) if others else len(lists[i])
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in first)] += 1
            for i in first:
                at[i] += 1
        for i in first:
            if at[i] == len(lists[i]):
                del at[i]
    return found


def posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, range, lists): the sorted ids of each filter's failures, of good and toxic documents, and of all."""
    def make():
        def work(ids, parts, texts):
            return ids, parts, [failed(t) for t in texts], [hashlib.sha256(t.encode()).digest() for t in texts]
        return work

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")), F.coalesce("text", F.lit("")))
    marked = checkpointed(map_slices(texts, make, "doc_id long, part string, failed int, digest binary"))
    # A text's first document is the only one with that text that passes the filter E.
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    none, no = F.lit(None).cast("string"), F.lit(0)
    facts = (
        marked.select("doc_id", "part", "failed", no.alias("first"), no.alias("good"), no.alias("toxic"))
        .unionByName(first.select("doc_id", none.alias("part"), no.alias("failed"), F.lit(1).alias("first"), no.alias("good"), no.alias("toxic")))
        .unionByName(labels.where("doc_id is not null").select(
            F.col("doc_id").cast("long"), none.alias("part"), no.alias("failed"), no.alias("first"),
            F.coalesce((F.col("quality") == 1).cast("int"), no).alias("good"), F.coalesce((F.col("toxic") == 1).cast("int"), no).alias("toxic")))
    )
    # Dealt once, by range: both groupings below find their rows in one place.
    facts = facts.withColumn("range", F.floor(F.col("doc_id") / RANGE_IDS)).repartition("range")
    known = facts.groupBy("range", "doc_id").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("first").alias("first"),
        F.max("good").alias("good"), F.max("toxic").alias("toxic")).where("part is not null")

    def ids(chosen: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(chosen, F.col("doc_id"))))

    fails = [F.col("failed").bitwiseAND(1 << i) > 0 for i in range(len(FILTERS) - 1)]
    lists = [*fails, F.col("first") == 0, F.col("good") == 1, F.col("toxic") == 1, F.lit(True)]
    return known.groupBy("part", "range").agg(F.array(*map(ids, lists)).alias("lists"))


def overlap_sizes(lists: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): documents of each part that fail exactly the filters named in ``failed``."""
    def make():
        def work(parts, ranges):
            rows = [(part, found, n) for part, lists_ in zip(parts, ranges, strict=True) for found, n in overlaps(lists_).items()]
            return list(zip(*rows, strict=True)) or [[], [], []]
        return work

    def listed(i: int) -> Column:
        return F.col("found").bitwiseAND(1 << i) > 0

    sizes = map_slices(lists.select("part", "lists"), make, "part string, found int, n long")
    names = F.concat_ws("", *(F.when(listed(i), name) for i, name in enumerate(FILTERS)))
    return sizes.groupBy("part", names.alias("failed"), listed(_GOOD).alias("good"), listed(_TOXIC).alias("toxic")).agg(F.sum("n").alias("n"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in each order: one row per part, filter_order and step, counting the part's documents.

    A part is a language (null: the empty string) and a null text is empty.
    Rows that share an id are one document: it is in the smallest of their
    parts, and fails A to D if one of them does and E if none of their texts
    is new. Rows without an id are left out.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    sizes = overlap_sizes(posting_lists(docs, labels))
    at_steps = (sizes.withColumn("filter_order", F.explode(F.lit(orders)))
                .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains(F.col("failed"), own)
    gone = F.call_function("translate", before, F.col("failed"), F.lit("")) != before

    def count(chosen: Column, each: Column | None = None) -> Column:
        return F.sum(F.when(chosen, F.col("n") if each is None else each).otherwise(0)).cast("long")

    # A document that fails k filters is removed by each of them in one of k orders.
    share = F.col("n") * (len(orders) / F.greatest(F.length("failed"), F.lit(1))).cast("long")
    return at_steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("failed") == own).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"), count(fails, share).alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlap of five common text filters over all documents, by language."""
    return audit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
