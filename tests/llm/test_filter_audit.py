"""The filter audit on small made-up texts, against running the filters one after the other."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from staylens.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, part string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def rows() -> tuple[list[tuple], list[tuple]]:
    """Short, repetitive, loud and marked-up texts, copies across languages, and odd ones."""
    r = random.Random(11)
    docs = []
    for i in range(160):
        words = [f"w{r.randrange(400 if r.random() < 0.6 else 60)}" for _ in range(r.choice([5, 60, 99, 100, 101, 160]))]
        if r.random() < 0.3:
            words = [w.upper() + "ABC" for w in words]
        text = " ".join(words) + (" #" if r.random() < 0.3 else "")
        docs.append((i, docs[r.randrange(i)][1] if i and r.random() < 0.4 else text, r.choice(["en", "de", "", None]), "x", "y"))
    docs += [(900, None, "en", "x", "y"), (901, "", "en", "x", "y"), (902, "é" * 9 + "A", "fr", "x", "y")]
    labels = [(i, r.randrange(2), r.randrange(2)) for i in range(0, 170, 2)]
    return docs, [*labels, (0, None, None), (2, 1, 0), (2, 0, 0)]


def fails(docs: list[tuple]) -> dict[int, str]:
    first, out = {}, {}
    for key, text, *_ in sorted(docs):
        text = text or ""
        words = text.split()
        out[key] = "".join(
            name
            for name, bad in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": first.setdefault(text, key) != key,
            }.items()
            if bad
        )
    return out


def test_equals_running_the_filters(spark):
    docs, labels = rows()
    failed = fails(docs)
    good, toxic = ({k for k, *v in labels if v[i] == 1} for i in (0, 1))
    expected, shares = {}, {}
    for part in {d[2] or "" for d in docs}:
        mine = [d[0] for d in docs if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                before = [k for k in mine if f in failed[k] and k not in left]
                left = [k for k in left if f not in failed[k]]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                lost = len(good.intersection(gone)), len(toxic.intersection(gone))
                expected[part, order, step] = (len(left), len(gone), len(before), sum(failed[k] == f for k in mine), *lost)
    counts = filter_audit.failure_counts(
        spark.createDataFrame(docs, DOCUMENTS).repartition(3), spark.createDataFrame(labels, LABELS)
    )
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(counts).collect()}
    assert found == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_neighbour_swaps_reach_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for level in filter_audit.neighbour_swaps(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len([*permutations(range(n))])


def test_no_documents_and_too_many_filters(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(counts).count() == 0
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit(counts, "ABCDEFGHI")
