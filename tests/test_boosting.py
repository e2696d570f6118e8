"""Boosted trees over codes split rows as one-hot indicators would."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockpilot.operators import boosting

ALL = {"step": 0.5, "row_share": 1.0, "feature_share": 1.0, "seed": 1}


def trained(spark, rows, rounds, depth):
    table = spark.createDataFrame(rows, "id int, x double, cluster int, item int, label double").repartition(3)
    model = boosting.fit(table, ["x"], boosting.Category("cluster", 3), boosting.Category("item", 40), "label", ["id"],
                         rounds=rounds, depth=depth, **ALL)
    return model, {r.id: r.prediction for r in model.transform(table).collect()}


@pytest.mark.parametrize("strongest", ["x", "cluster", "item"])
def test_first_split_is_the_best_of_all_indicators_and_numbers(spark, strongest):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        x, cluster, item = float(rng.randrange(8)), rng.randrange(3), rng.randrange(40)
        hit = {"x": x > 4, "cluster": cluster == 1, "item": item == 7}[strongest]
        rows.append((i, x, cluster, item, rng.random() + (30.0 if hit else 0.0)))
    splits = [lambda r, v=v: r[1] > v for v in range(8)] + [lambda r, v=v: r[2] == v for v in range(2)] + [lambda r, v=v: r[3] == v for v in range(39)]

    def means(goes_right):
        sides = [[r[4] for r in rows if bool(goes_right(r)) is side] for side in (False, True)]
        return [sum(s) / len(s) if s else 0.0 for s in sides]

    def error(goes_right):
        mean = means(goes_right)
        return sum((r[4] - mean[bool(goes_right(r))]) ** 2 for r in rows)

    best = min(splits, key=error)
    mean = means(best)
    model, got = trained(spark, rows, rounds=1, depth=1)
    assert (model.numFeatures, model.getNumTrees, model.totalNumNodes) == (1 + 2 + 39, 1, 3)
    assert got == pytest.approx({r[0]: mean[bool(best(r))] for r in rows}, rel=1e-4)


def test_more_rounds_than_between_checkpoints_explain_nearly_all(spark):
    rows = [(i, float(i % 5), i % 3, i % 40, (i % 5) + 10.0 * (i % 40 == 3)) for i in range(600)]
    _, got = trained(spark, rows, rounds=boosting.ROUNDS_PER_CHECKPOINT + 3, depth=3)
    assert max(abs(got[r[0]] - r[4]) for r in rows) < 0.1


def test_more_rounds_take_no_more_jobs_on_a_table_of_one_partition(spark):
    rows = [(i, float(i % 5), i % 3, i % 40, float(i % 7)) for i in range(300)]
    jobs = []
    for rounds in (2, 12):
        group = f"boosting-{rounds}-rounds"
        spark.sparkContext.setJobGroup(group, group)
        model, _ = trained(spark, rows, rounds=rounds, depth=2)
        assert model.getNumTrees == rounds
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert 0 < jobs[0] == jobs[1]


def test_several_partitions_explain_as_much_as_one(spark, monkeypatch):
    rows = [(i, float(i % 5), i % 3, i % 40, (i % 5) + 10.0 * (i % 40 == 3) + 5.0 * (i % 3 == 1)) for i in range(600)]
    _, one = trained(spark, rows, rounds=4, depth=3)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 150)
    _, several = trained(spark, rows, rounds=boosting.ROUNDS_PER_CHECKPOINT + 3, depth=3)
    assert max(abs(several[r[0]] - r[4]) for r in rows) < 0.1
    _, several = trained(spark, rows, rounds=4, depth=3)
    assert several == pytest.approx(one, rel=1e-4)


def test_counting_only_smaller_children_gives_the_counts_of_all_rows():
    rng = np.random.default_rng(7)
    rows = boosting.Rows(0, rng.integers(0, 32, (500, 1)), rng.integers(0, 3, 500), rng.integers(0, 40, 500), np.arange(40), rng.random(500))
    # Splits x above 9, then item 7 on the left and cluster 1 on the right.
    tree = boosting.Tree(np.array([0, 2, 1]), np.array([9, 7, 1]), np.zeros(4))
    sizes, walk = [boosting.RANGES, 3, 40], rows.walk()
    for depth in range(3):
        counted = walk.counts(tree, depth, sizes)
        for got, all_rows in zip(counted, rows.walk().counts(tree, depth, sizes), strict=True):
            assert got.shape == all_rows.shape == (2, 2**depth, got.shape[2])
            assert np.allclose(got, all_rows)
        assert counted[0][0].sum() == 500
