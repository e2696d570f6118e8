"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and a to river stone market walks quiet morning letter seven blue carries".split()) + rng.choice(["", "", str(rng.randrange(99)), "."]) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty, blank, tiny, repeated and very long texts; two columns share names with results."""
    texts = [None, "", " \t\n ", "one", "two words", prose(1, 200), prose(1, 200), prose(1, 199) + " end", prose(2, 40_000), "x" * 200_000, "na " * 3000,
             "Ünïcode wörds \U0001f600 " * 30, prose(3, 60) + "\n" + prose(4, 60), prose(4, 60) + " " + prose(5, 20)]
    rows = [(i, t, "en", [None, "b", "a"][i % 3], None, 7, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, prose(1, 200), None, None, None, None, None), (None, None, None, "b", None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
