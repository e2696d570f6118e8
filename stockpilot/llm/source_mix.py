"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source are packed into blocks. Every output shard draws how
many of its slots each source fills (multinomial draws whose weights are the
slots a source still has to get, so all shards together meet the targets). A
source's slots go through a pseudorandom permutation of its block indexes, so
each pass over the source takes every block once, in mixed order. Slots and
blocks are then joined by index.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import WORD, map_slices, read
from stockpilot.operators.ranking import global_running

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most that a source is repeated.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
#: Small sources are cut into shorter blocks, to have this many of them; a block has at least the words below.
LEAST_BLOCKS = 200
LEAST_BLOCK_WORDS = 4
SHARDS = 64
SEED = 42
_SLOTS_AT_ONCE = 10_000


class Source(NamedTuple):
    """One source: its place in the order, words in it and before it, target words, words per block, blocks, and drawn slots."""
    number: int
    name: str | None
    size: int
    before: int
    target: float
    block_words: int
    blocks: int
    slots: int


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
            max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words to take from each source: the total shared by weight, what exceeds a source's limit shared anew."""
    result = [0.0] * len(sizes)
    left, open_ = total_share * sum(sizes), list(range(len(sizes)))
    while open_:
        weight = sum(weights[i % len(weights)] for i in open_)
        share = {i: left * weights[i % len(weights)] / weight for i in open_}
        full = [i for i in open_ if share[i] > max_repeats * sizes[i]]
        for i in full or open_:
            result[i] = float(max_repeats * sizes[i]) if full else share[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return result


def plan_sources(sized: DataFrame, block_words: int) -> list[Source]:
    """Targets per source; ``sized`` has ``source`` and ``size``. One row per source comes to the driver."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    plan, before = [], 0
    for i, (row, target) in enumerate(zip(rows, targets([r["size"] for r in rows]), strict=True)):
        words = min(block_words, max(LEAST_BLOCK_WORDS, row["size"] // LEAST_BLOCKS))
        blocks = math.ceil(row["size"] / words)
        # By the source's mean block: its last one is short, which counts in a small source. None is left out.
        slots = max(1, round(target * blocks / row["size"])) if target else 0
        plan.append(Source(i, row["source"], row["size"], before, target, words, blocks, slots))
        before += row["size"]
    return plan


def draw_counts(slots: list[int], shards: int = SHARDS, seed: int = SEED) -> np.ndarray:
    """Slots of each source (column) in each output shard (row); the columns add up to ``slots``."""
    rng = np.random.default_rng(seed)
    left, counts = np.array(slots, np.int64), []
    for shard in range(shards):
        room = -(-int(left.sum()) // (shards - shard))
        drawn = np.minimum(rng.multinomial(room, left / max(1, left.sum())), left) if room else left * 0
        if shard == shards - 1:
            drawn = left
        counts.append(drawn)
        left = left - drawn
    return np.array(counts).reshape(shards, len(slots))


def _multiplier(blocks: int, seed: int) -> int:
    """A factor without a common divisor with ``blocks``, near the golden section of it."""
    factor = int(blocks * 0.6180339887) + seed % 97
    while math.gcd(factor, blocks) != 1:
        factor += 1
    return factor % blocks if blocks > 1 else 0


def drawn_slots(spark: SparkSession, sources: list[Source], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(shard, number, slot, block): which block of source ``number`` each of its slots takes."""
    counts = draw_counts([s.slots for s in sources], shards, seed)
    firsts = np.vstack([np.zeros(len(sources), np.int64), counts.cumsum(axis=0)])
    rows = [(shard, s.number, int(firsts[shard, i]), int(firsts[shard + 1, i]), s.blocks, _multiplier(s.blocks, seed))
            for shard in range(shards) for i, s in enumerate(sources) if counts[shard, i]]
    runs = spark.createDataFrame(rows, "shard int, number int, first long, end long, blocks long, factor long").repartition("shard", "number")
    some = runs.withColumn("from", F.explode(F.sequence("first", F.col("end") - 1, F.lit(_SLOTS_AT_ONCE).cast("long"))))
    slots = some.withColumn("slot", F.explode(F.sequence("from", F.least("end", F.col("from") + _SLOTS_AT_ONCE) - 1)))
    # Each pass over a source is a permutation of its blocks; passes start at different places.
    mixed = F.expr("(cast(slot % blocks as decimal(19,0)) * factor + (slot div blocks) * 7919) % blocks").cast("long")
    return slots.select("shard", "number", "slot", mixed.alias("block"))


def n_words(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pack(sized: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, list[Source]]:
    """``sized`` (doc_id, source, size, ...) with its source's figures and the blocks that each text reaches into.

    Adds ``number``, ``source_size`` and ``target`` of the source, a unique
    ``position``, and ``blocks``, structs (block, skip, words): the text gives
    ``words`` words to the block, after ``skip`` others. Within a source the
    texts are packed in a fixed pseudorandom order.
    """
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    placed = global_running(sized, order, "size", "position", "_end")
    sources = plan_sources(sized, block_words)
    known = sized.sparkSession.createDataFrame(
        [(s.name, s.number, s.before, s.size, s.target, s.block_words) for s in sources],
        "_name string, number int, _before long, source_size long, target double, _words long")
    placed = placed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_name")))
    end = F.col("_end") - F.col("_before")
    start = end - F.col("size")
    words = F.col("_words")

    def part(block):
        inside = F.greatest(block * words, start)
        return F.struct(block.alias("block"), (inside - start).alias("skip"), (F.least((block + 1) * words, end) - inside).alias("words"))

    reached = F.transform(F.sequence(F.floor(start / words), F.floor((end - 1) / words)), part)
    return placed.withColumn("blocks", F.when(F.col("size") > 0, reached)).drop("_name", "_before", "_end", "_words"), sources


def draw(packed: DataFrame, sources: list[Source]) -> DataFrame:
    """One row per text and block, with ``uses``: how often the mix takes that block (null: never)."""
    slots = drawn_slots(packed.sparkSession, sources)
    uses = slots.groupBy("number", "block").agg(F.count("*").alias("uses"))
    parts = packed.select("*", F.explode_outer("blocks").alias("part")).drop("blocks").select("*", "part.*").drop("part")
    # Spark takes the exploded slots for a small table; they grow with the corpus, so they are not broadcast.
    return parts.join(uses.hint("merge"), ["number", "block"], "left")


def _cut():
    """Texts as the mix takes them: one for each pass over the source that reaches the text."""
    word = re.compile(WORD)

    def passes(text, parts):
        spans = [m.span() for m in word.finditer(text)]
        for turn in range(max(p["uses"] for p in parts)):
            runs = []
            for p in sorted((p for p in parts if p["uses"] > turn), key=lambda p: p["skip"]):
                if runs and runs[-1][1] == p["skip"]:
                    runs[-1][1] += p["words"]
                else:
                    runs.append([p["skip"], p["skip"] + p["words"]])
            whole = runs == [[0, len(spans)]]
            yield text if whole else "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in runs)

    def work(texts, parts, *others):
        rows = [(new, *row) for text, own, *row in zip(texts, parts, *others, strict=True) for new in passes(text, own)]
        return list(zip(*rows, strict=True)) or [[] for _ in range(len(others) + 1)]
    return work


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: a row per pass that takes words of it, with those words as its text.

    A text taken whole is unchanged. Texts without words give no row. Repeated
    rows are packed once and drawn alike.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    sized = keyed.select("doc_id", "source", "_key", n_words().alias("size")).distinct()
    taken = (draw(*pack(sized)).where("uses > 0").groupBy("doc_id", "_key")
             .agg(F.collect_list(F.struct("skip", "words", "uses")).alias("_parts")))
    same = F.col("t._key").eqNullSafe(F.col("d._key")) & F.col("t.doc_id").eqNullSafe(F.col("d.doc_id"))
    others = [c for c in docs.columns if c != "text"]
    found = keyed.alias("d").join(taken.alias("t"), same).select("d.text", "_parts", *(F.col(f"d.`{c}`") for c in others))
    schema = found.drop("_parts").schema
    return map_slices(found, _cut, schema).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read(spark, tables_dir, "documents")
    drawn = draw(*pack(docs.select("doc_id", "source", n_words().alias("size"))))
    taken = F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).cast("long")
    return (drawn.groupBy("position", "doc_id", "size", "source_size", "target").agg(taken.alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
