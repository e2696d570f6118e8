"""Removing passages that an earlier document has already.

A window is a run of consecutive words; a word goes if a window that covers it
also starts in a document with a smaller id. Every window has an *anchor*, the
smallest hash among the shorter word groups inside it, so equal windows have
equal anchors wherever they stand. Neighbouring windows with one anchor form a
*stretch*.

1. Anchors found in one document only are put aside with the windows they stand for.
2. Stretches of the others are dealt to shards by anchor, equal ones as one. An
   anchor with more stretches than a shard holds, as a frequent phrase has, is
   *crowded*: its windows are dealt one by one, each by its own words.
3. Each shard builds an FM-index of its stretches and streams their windows
   against it: backward search gives every place a window occurs in, and so the
   smallest id of a document that has it.
4. The findings go back to the documents, whose words are then taken out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.fm_index import FmIndex
from stockpilot.llm.tables import map_slices, read
from stockpilot.llm.word_codes import WordCodes
from stockpilot.sources.store import checkpointed

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
MOST_WINDOWS = 32
#: Bytes of a word's code that are sent to a shard.
CODE_BYTES = 6
#: Stretches per shard, about.
SHARD_STRETCHES = 40_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive codes."""
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ codes[i:len(codes) - size + 1 + i]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def stretches(codes: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of windows of each stretch of a document with at least ``window`` words."""
    anchors = _hashes(codes, ANCHOR_WORDS)
    inside = window - ANCHOR_WORDS + 1
    span = 1
    while span < inside:  # smallest of ever more neighbours
        step = min(span, inside - span)
        anchors = np.minimum(anchors[step:], anchors[:-step])
        span += step
    new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    first = np.flatnonzero(new)
    # A text that repeats itself has long runs of one anchor: they are cut.
    nth = np.arange(len(anchors)) - np.repeat(first, np.diff(np.append(first, len(anchors))))
    first = np.flatnonzero(nth % MOST_WINDOWS == 0)
    return (anchors[first] >> np.uint64(16)).view(np.int64), first, np.diff(np.append(first, len(anchors)))


def _keys(codes: np.ndarray, first: np.ndarray, windows: np.ndarray, window: int, seed: int = 0) -> list[int]:
    """A 64-bit key of the words of each stretch."""
    raw = codes.tobytes()
    return [xxhash.xxh3_64_intdigest(raw[8 * a:8 * (a + n + window - 1)], seed) - (1 << 63) for a, n in zip(first.tolist(), windows.tolist(), strict=True)]


def _single_keys(codes: np.ndarray, first: np.ndarray, window: int) -> list[int]:
    """Keys of windows that are dealt one by one; no stretch has such a key."""
    return _keys(codes, first, np.ones_like(first), window, seed=1)


def _anchors(window: int):
    code = WordCodes()

    def work(doc_ids, texts):
        ids, anchors = [], []
        for doc_id, text in zip(doc_ids, texts, strict=True):
            if len(codes := code(text.encode())) >= window:
                found = stretches(codes, window)[0]
                anchors.append(found)
                ids.append(np.full(len(found), doc_id))
        return (np.concatenate(ids), np.concatenate(anchors)) if ids else ([], [])
    return work


def _shared_stretches(window: int):
    code, unpack = WordCodes(), zstandard.ZstdDecompressor().decompress

    def work(doc_ids, texts, shared, crowded):
        rows = []
        for doc_id, text, own, split in zip(doc_ids, texts, shared, crowded, strict=True):
            if not own:
                continue
            codes = code(unpack(text))
            anchors, first, windows = stretches(codes, window)
            some = np.isin(anchors, np.array(own, np.int64))
            anchors, first, windows = anchors[some], first[some], windows[some]
            groups = anchors.tolist()
            if split:
                some = np.isin(anchors, np.array(split, np.int64))
                single = np.concatenate([np.arange(f, f + n) for f, n in zip(first[some], windows[some], strict=True)])
                single_keys = _single_keys(codes, single, window)
                first, windows, groups = first[~some], windows[~some], anchors[~some].tolist() + single_keys
                keys = _keys(codes, first, windows, window) + single_keys
                first, windows = np.append(first, single), np.append(windows, np.ones_like(single))
            else:
                keys = _keys(codes, first, windows, window)
            low = codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
            own = {k: (doc_id, g, k, np.ascontiguousarray(low[f:f + n + window - 1]).tobytes())
                   for k, g, f, n in zip(keys, groups, first.tolist(), windows.tolist(), strict=True)}
            rows += own.values()
        return list(zip(*rows, strict=True)) or [[]] * 4
    return work


def first_holders(shard: pa.Table, window: int = WINDOW_WORDS) -> pa.Table:
    """For each stretch (key, codes, first_id, last_id), by window: the smallest id of a document that has the window.

    Stretches are left out if no document that has them comes after such a one.
    """
    raw = shard["codes"].to_pylist()
    lengths = np.array([len(r) // CODE_BYTES for r in raw])
    codes = np.zeros((lengths.sum(), 8), np.uint8)
    codes[:, :CODE_BYTES] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, CODE_BYTES)
    index = FmIndex(codes.view(np.uint64).ravel(), lengths)
    windows = lengths - window + 1
    own = np.repeat(np.arange(len(raw)), windows)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    low, which = np.unique(index.search(index.starts[own] + nth, window), return_inverse=True)
    # All windows are searched, so the suffixes of one end where the next begin, but for suffixes shorter than a window.
    stretch = np.searchsorted(index.starts, index.suffixes, side="right") - 1
    short = index.ends[stretch] - index.suffixes < window
    holder = np.where(short, np.iinfo(np.int64).max, np.asarray(shard["first_id"])[stretch])
    smallest = np.minimum.reduceat(holder, low)[which]
    by_stretch = np.split(smallest, np.cumsum(windows)[:-1])
    found = [(k, s) for k, s, last in zip(shard["key"].to_pylist(), by_stretch, shard["last_id"].to_pylist(), strict=True) if s.min() < last]
    return pa.table({"key": pa.array([k for k, _ in found], pa.int64()), "holders": pa.array([s for _, s in found], pa.list_(pa.int64()))})


def _removal(window: int):
    code, unpack = WordCodes(), zstandard.ZstdDecompressor().decompress

    def work(doc_ids, texts, repeated):
        words, kept = [], []
        for text, found in zip(texts, repeated, strict=True):
            text = unpack(text)
            own = text.split()
            words.append(len(own))
            if found and len(own) >= window:
                codes = code(text)
                _, first, windows = stretches(codes, window)
                marks = {f["key"]: f["marks"] for f in found}
                change = np.zeros(len(own) + 1, np.int64)
                keys = _keys(codes, first, windows, window)
                if single := marks.keys() - set(keys):
                    for at, key in enumerate(_single_keys(codes, np.arange(len(codes) - window + 1), window)):
                        if key in single:
                            change[at] += 1
                            change[at + window] -= 1
                for key, at, n in zip(keys, first.tolist(), windows.tolist(), strict=True):
                    if mark := marks.get(key):
                        for i in range(n):
                            if mark >> i & 1:
                                change[at + i] += 1
                                change[at + i + window] -= 1
                own = [w for w, covered in zip(own, np.cumsum(change).tolist(), strict=False) if not covered]
            kept.append(own)
        return doc_ids, words, [n - len(k) for n, k in zip(words, kept, strict=True)], [b" ".join(k).decode() for k in kept]
    return work


def _packed():
    pack = zstandard.ZstdCompressor().compress
    return lambda doc_ids, texts: (doc_ids, [pack(text.encode()) for text in texts])


def dealt_stretches(docs: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The compressed texts, the shared stretches of each document, and the distinct ones with their ``shard``."""
    anchors = map_slices(docs.where("doc_id is not null"), lambda: _anchors(window), "doc_id long, anchor long")
    common = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
              .where("a < b").select("anchor", (F.col("n") > SHARD_STRETCHES).alias("crowded")))
    shared = checkpointed(anchors.join(common, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"),
        F.sum(F.when(F.col("crowded"), window - ANCHOR_WORDS + 1).otherwise(1)).alias("n")))

    # Both joins with the texts are left joins on the same side, so that they share one shuffle of the compressed texts.
    packed = map_slices(docs, _packed, "doc_id long, text binary")
    found = map_slices(packed.join(shared.drop("n"), "doc_id", "left"), lambda: _shared_stretches(window),
                       "doc_id long, dealt_by long, key long, codes binary")
    shards = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // SHARD_STRETCHES
    distinct = found.groupBy("dealt_by", "key").agg(
        F.first("codes").alias("codes"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return packed, found, distinct.withColumn("shard", F.pmod(F.xxhash64("dealt_by"), F.lit(shards)))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of ``docs``; ``text`` has the kept words, joined by spaces.

    A null text has no words. Rows without an id lose nothing and take nothing
    from others; repeated rows of one id are treated alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    packed, found, dealt = dealt_stretches(docs, window)
    holders = dealt.groupBy("shard").applyInArrow(lambda rows: first_holders(rows, window), "key long, holders array<long>")

    mark = F.aggregate(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.call_function("shiftleft", F.lit(1), i)).otherwise(0)),
                       F.lit(0), lambda a, b: a.bitwiseOR(b))
    marks = found.select("doc_id", "key").join(holders, "key").select("doc_id", "key", mark.alias("marks")).where("marks <> 0")
    repeated = marks.groupBy("doc_id").agg(F.collect_list(F.struct("key", "marks")).alias("repeated"))
    return map_slices(packed.join(repeated, "doc_id", "left"), lambda: _removal(window), "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat passages of earlier ones, and a checksum of those kept."""
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
