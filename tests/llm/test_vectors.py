"""Nearest vectors and vector codes against plain versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from stockpilot.llm import part_codes, vectors

ODD = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [], 1), (904, [float("inf")] * 8, None), (905, [1.0] * 3, 2), (None, [1.0] * 8, 1)]


def embeddings(spark, values: np.ndarray, odd: bool = True):
    rows = [(i, v.tolist(), None if i % 7 == 3 else i % 3) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + (ODD if odd else []), "vec_id long, embedding array<double>, label int").repartition(3)


def all_nearest(values: np.ndarray, query: int, top: int) -> list[int]:
    scores = (values * values[query]).sum(axis=1)
    return [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query][:top]


def plain_codes(parts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of (row, part, position), every part compared with every entry."""
    books = parts[:16].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if number < rounds:
            for p in range(parts.shape[1]):
                for e in range(books.shape[1]):
                    if (own := parts[codes[:, p] == e, p]).size:
                        books[p, e] = own.sum(axis=0) // len(own)
    return codes, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread", ["even", "few values", "few rows"])
def test_codes_equal_comparing_with_every_entry(spark, tmp_path, spread):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(9 if spread == "few rows" else 700, 16))
    if spread == "few values":
        values = np.round(values)
    folder = tmp_path / "t"
    embeddings(spark, values).write.parquet(str(folder / "embeddings.parquet"))
    rows = {r.vec_id: r for r in part_codes.embedding_codes(spark, str(folder)).collect()}
    codes, errors, books = plain_codes(np.floor(values * 4096).astype(int).reshape(len(values), 8, 2), 6)
    labels = [None if i % 7 == 3 else i % 3 for i in range(len(values))]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert len(rows) == len(values)
    for i, label in enumerate(labels):
        assert rows[i].code == "".join(f"{c:02x}" for c in codes[i]) and rows[i].error == errors[i]
        assert rows[i].label_error == sum(e for e, other in zip(errors, labels) if other == label)
        assert rows[i].codebooks_sha256 == digest


def test_parts_near_their_entry_are_not_compared(monkeypatch):
    rng = np.random.default_rng(5)
    book = rng.integers(-4000, 4000, size=(16, 8))
    old = rng.integers(16, size=5000)
    points = book[old] + rng.integers(-200, 200, size=(5000, 8))
    compared, plain = [], part_codes.distances
    monkeypatch.setattr(part_codes, "distances", lambda points, entry: compared.append(len(points)) or plain(points, entry))
    new, _ = part_codes.assign(points, old, book, np.ones(16, bool))
    assert (new == old).all() and sum(compared) < 2 * 5000
