"""Text quality by logistic regression on hashed word n-grams.

Features are word pairs and single words, and one to three neighbouring word
shapes (kinds of characters, or a mark for a word said twice in a row), so that
unseen words count too. Weights come from follow-the-regularised-leader
updates; a score is a sparse dot product with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import held_out, labelled_sample, map_slices, read
from stockpilot.llm.word_codes import WordCodes

BUCKETS = 1 << 18
#: Labelled documents to learn from, at most, and the parts that learn side by side.
SAMPLE_ROWS = 8_000
LEARNERS = 4
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
FOLD = (4, 2)
THRESHOLD = 0.7
#: A feature's value is this many times its share of the words.
SCALE = 10.0



class Features:
    """Buckets of the n-grams of a text, repeats included."""

    def __init__(self):
        self.codes = WordCodes()
        kinds = np.arange(256, dtype=np.uint8)
        for first, last, kind in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0"), ("\x80", "\xff", "a")):
            kinds[ord(first):ord(last) + 1] = ord(kind)
        self.kinds = kinds

    def __call__(self, text: str) -> tuple[np.ndarray, int]:
        """The buckets and the number of words."""
        data = text.encode()
        word = self.codes(data.lower())
        if not len(word):
            return np.zeros(0, np.int64), 0
        kinds = self.kinds[np.frombuffer(data, np.uint8)]
        # A word's shape has one sign for each run of like characters.
        shape = self.codes(kinds[np.concatenate(([True], kinds[1:] != kinds[:-1]))])
        shape[1:][word[1:] == word[:-1]] = 7
        parts = [_grams(word, 1, 1), _grams(word, 2, 2), _grams(shape, 1, 3), _grams(shape, 2, 4), _grams(shape, 3, 5)]
        return np.concatenate(parts).astype(np.int64), len(word)


def _grams(codes: np.ndarray, n: int, kind: int) -> np.ndarray:
    total = np.full(max(0, len(codes) - n + 1), kind, np.uint64)
    for i in range(n if len(total) else 0):
        total = (total ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
    return total >> np.uint64(46)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all buckets; the last one is the intercept."""
    features = Features()
    rows = []
    for text, label in zip(texts, labels, strict=True):
        found, n_words = features(text)
        index, counts = np.unique(found, return_counts=True)
        rows.append((np.append(index, BUCKETS), np.append(counts * (SCALE / max(1, n_words)), 1.0), label))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            index, value, label = rows[i]
            w = weights(z[index], n[index])
            gradient = (_sigmoid(w @ value) - label) * value
            grown = n[index] + gradient * gradient
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / ALPHA * w
            n[index] = grown
    return weights(z, n)


def fit(sample: DataFrame) -> np.ndarray:
    """Mean weights of learners that each see a part of ``sample`` (doc_id, text, label)."""
    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        weights = train(rows["text"].to_pylist(), rows["label"].to_pylist())
        index = np.flatnonzero(weights)
        return pa.table({"bucket": index.astype(np.int32), "weight": weights[index]})

    parts = sample.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(LEARNERS))).groupBy("part")
    learned = parts.applyInArrow(learn, "bucket int, weight double")
    mean = learned.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()  # a row per bucket at most
    weights = np.zeros(BUCKETS + 1)
    weights[np.asarray(mean["bucket"])] = np.asarray(mean["weight"]) / LEARNERS
    return weights


def scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) per row of ``docs``; a null or empty text gets the intercept's score."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def make():
        w, features = sent.value, Features()

        def score(text: str) -> float:
            found, n_words = features(text)
            return float(_sigmoid(w[found].sum(dtype=np.float64) * SCALE / max(1, n_words) + w[BUCKETS]))
        return lambda ids, texts: (ids, [score(t or "") for t in texts])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of the held-out fold are not learned from."""
    docs = read(spark, tables_dir, "documents")
    weights = fit(labelled_sample(docs, read(spark, tables_dir, "labels"), "quality", FOLD, SAMPLE_ROWS))
    return scores(docs, weights).select(
        "doc_id", held_out(FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
