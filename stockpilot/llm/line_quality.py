"""Quality rules over whole texts: lines are labelled as content or boilerplate in sequence.

A linear-chain conditional random field scores each line by a few measures of
it and each step between neighbouring lines; Viterbi decoding gives the best
labels. A document stays if enough of its words are in content lines and it
passes plain rules on length and repetition.

The field is trained on all lines of labelled documents: stretches of good and
of poor ones are strung together, so that the true labels change within a sequence.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import WORD, labelled_sample, map_slices, read

MIN_WORDS = 50
#: Percent of words that may be in three-word windows found twice or more.
MAX_REPEATED = 50
MIN_CONTENT_SHARE = 0.5

SAMPLE_ROWS = 4_000
#: Lines of the stretches that training texts are cut into, and stretches strung together.
STRETCH_LINES = 20
CHAINED = 4
ROUNDS = 300
RATE = 0.3
FOLD = (4, 2)

_WORD = re.compile(WORD)
_SYMBOL = re.compile(r"[#*$%&|<>]")


class Field(NamedTuple):
    """Weights of the line measures for content (boilerplate has 0), and of steps from one label to the next."""
    lines: np.ndarray
    steps: np.ndarray


def measures(words: list[str], line: str, seen: bool) -> tuple[float, ...]:
    """What a line is judged by; ``seen``: it equals an earlier line."""
    n = len(words)
    return (
        1.0, min(1.0, len(_SYMBOL.findall(line)) / n), sum(map(str.isupper, words)) / n, 1 - len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n, float(seen), float(n < 4),
        min(1.0, sum(map(str.isdigit, line)) / len(line) * 4), float(line.rstrip().endswith((".", "?", "!", '"', "”", "»"))))


def read_lines(text: str) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Measures and word count of each line with a word, and how many equal an earlier one."""
    rows, sizes, seen, repeated = [], [], set(), 0
    for line in text.split("\n"):
        if words := _WORD.findall(line):
            repeated += line in seen
            rows.append(measures(words, line, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return rows, sizes, repeated


def viterbi(field: Field, rows: np.ndarray) -> np.ndarray:
    """The best labels (1: content) of a sequence of lines."""
    (stay_0, to_1), (to_0, stay_1) = field.steps.tolist()
    gains = (rows @ field.lines).tolist()
    zero, one, back = 0.0, gains[0], []
    for gain in gains[1:]:
        from_0, from_1 = zero + to_1 > one + stay_1, zero + stay_0 > one + to_0
        back.append((0 if from_1 else 1, 0 if from_0 else 1))
        zero, one = max(zero + stay_0, one + to_0), gain + max(zero + to_1, one + stay_1)
    labels = [int(one > zero)]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def train(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = ROUNDS) -> Field:
    """Gradient ascent on the likelihood of labelled sequences (measures, labels), all sequences at once."""
    longest = max(len(labels) for _, labels in sequences)
    n, width = len(sequences), sequences[0][0].shape[1]
    x, y, real = np.zeros((longest, n, width)), np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for i, (rows, labels) in enumerate(sequences):
        x[:len(labels), i], y[:len(labels), i], real[:len(labels), i] = rows, labels, True
    pairs = real[1:]
    true_steps = np.array([[((y[:-1] == a) & (y[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    lines, steps = np.zeros(width), np.zeros((2, 2))
    for _ in range(rounds):
        gain = np.exp(np.clip(np.stack((np.zeros(real.shape), x @ lines), axis=-1), -30, 30))
        gain[~real] = 1.0
        move = np.exp(steps)
        forward, backward = np.empty_like(gain), np.ones_like(gain)
        forward[0] = gain[0] / gain[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            now = forward[t - 1] @ move * gain[t]
            forward[t] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            now = (backward[t + 1] * gain[t + 1]) @ move.T
            backward[t] = np.where(pairs[t][:, None], now / now.sum(axis=1, keepdims=True), 1.0)
        share = forward * backward
        share /= share.sum(axis=2, keepdims=True)
        both = forward[:-1, :, :, None] * move * (gain[1:] * backward[1:])[:, :, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        total = real.sum()
        lines += RATE * (np.einsum("tn,tnw->w", (y - share[..., 1]) * real, x) / total * 10 - 0.001 * lines)
        steps += RATE * ((true_steps - both[pairs].sum(axis=0)) / total * 10 - 0.001 * steps)
    return Field(lines, steps)


def fit(sample: DataFrame) -> Field:
    """The field for a bounded ``sample`` (doc_id, text, label) of good (1) and poor (0) documents."""
    def make():
        def work(ids, texts, labels):
            rows = [read_lines(text)[0] for text in texts]
            return ids, labels, [[value for row in found for value in row] for found in rows]
        return work

    width = len(measures(["a"], "a", False))
    found = map_slices(sample, make, "doc_id long, label int, flat array<double>").where("size(flat) > 0").toPandas()
    found = found.sort_values("doc_id", ignore_index=True)
    # Good and poor stretches in equal numbers, in a fixed mixed order.
    size = STRETCH_LINES * width
    by_label = [[flat[at:at + size] for flat in found.flat[found.label == label] for at in range(0, len(flat), size)] for label in (0, 1)]
    if not all(by_label):
        return Field(np.array([2.0] + [-4.0] * (width - 2) + [1.0]), np.eye(2))
    rng = np.random.default_rng(0)
    texts = [(np.array(own[i % len(own)]).reshape(-1, width), label) for label, own in enumerate(by_label) for i in range(max(map(len, by_label)))]
    order = rng.permutation(len(texts))
    chains = [[texts[i] for i in order[at:at + CHAINED]] for at in range(0, len(order), CHAINED)]
    return train([(np.vstack([rows for rows, _ in chain]), np.concatenate([np.full(len(rows), label) for rows, label in chain])) for chain in chains])


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen, twice = set(), set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered, count = 0, 0
    for i, window in enumerate(windows):
        if window in twice:
            count += i + 3 - max(covered, i)
            covered = i + 3
    return count


def judge(docs: DataFrame, field: Field) -> DataFrame:
    """Measures and verdict per row of ``docs``; a null text has no words and fails."""
    def one(text: str) -> tuple:
        words = _WORD.findall(text)
        rows, sizes, repeated_lines = read_lines(text)
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED * len(words)
        content = float(np.dot(viterbi(field, np.array(rows)), sizes)) / len(words) if rows else 0.0
        return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), repeated_lines, repeats, failed,
                not failed and content >= MIN_CONTENT_SHARE, content)

    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda: lambda ids, texts: (ids, *zip(*(one(t or "") for t in texts), strict=True)),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    docs = read(spark, tables_dir, "documents")
    return judge(docs, fit(labelled_sample(docs, read(spark, tables_dir, "labels"), "quality", FOLD, SAMPLE_ROWS)))
