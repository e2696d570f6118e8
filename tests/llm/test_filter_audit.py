"""The filter audit against counting document by document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from stockpilot.llm import filter_audit

from .conftest import odd_rows, prose


def plain_audit(rows, labels):
    """Filters applied one after the other; rows are (doc_id, text, lang)."""
    fails, first = {}, {}
    for doc_id, text, _ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
                 "D": bool(re.search(r"[#$%&*|]", text or "")), "E": first.setdefault(text or "", doc_id) != doc_id}
        fails[doc_id] = {name for name, bad in found.items() if bad}
    result = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                bad = {i for i in ids if name in fails[i]}
                gone, left = bad & left, left - bad
                shapley[name] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), len(bad - gone), sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return result


def test_audit_equals_counting_documents(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 16)
    rng = random.Random(3)
    texts = [prose(i % 90, rng.choice([20, 120])) + rng.choice(["", "", " #1", " A" * 60, " VERY LOUD" * 9]) for i in range(200)]
    rows = [(rng.randrange(5) + 5 * i, t, rng.choice(["en", "en", "de", None])) for i, t in enumerate(texts)]
    rows += [(2000 + i, r[1], "odd") for i, r in enumerate(odd_rows()[:14])]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows if rng.random() < 0.7}
    docs = spark.createDataFrame([(*r, 1, 5) for r in rows], "doc_id long, text string, lang string, n long, part int").repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(99_999, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit(docs, marks).collect()}
    assert got == plain_audit(rows, labels)


def test_overlaps_of_lists():
    rng = random.Random(1)
    for density in (0.02, 0.5, 1):
        lists = [sorted(i for i in range(500) if rng.random() < density * share) for share in (1, 0.3, 0.9, 0)]
        plain = {}
        for i in set().union(*lists):
            key = sum(1 << n for n, ids in enumerate(lists) if i in ids)
            plain[key] = plain.get(key, 0) + 1
        assert filter_audit.overlaps(lists) == plain
    assert filter_audit.overlaps([[], []]) == {}


def test_audit_of_odd_and_no_documents(spark, odd_docs, no_docs):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(odd_docs, marks).collect()
    assert len(rows) == 600 and {r.kept + r.removed for r in rows if r.step == 1} == {14}
    assert filter_audit.audit(no_docs, marks).count() == 0
