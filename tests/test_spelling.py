"""Texts a few edits apart, against measuring every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from staylens.operators.spelling import similar_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_equals_measuring_every_pair(spark, most):
    r = random.Random(most)
    rows = [(r.choice(["a", "b"]), "".join(r.choice("xyzé𝄞") for _ in range(r.randrange(9)))) for _ in range(160)]
    base = "hotel by the lake"
    for _ in range(60):  # made-up names with random slips
        name = list(base)
        for _ in range(r.randrange(4)):
            name[r.randrange(len(name))] = r.choice(["", "q", "eé"])
        rows.append(("a", "".join(name)))
    frame = spark.createDataFrame([*rows, *rows[:20], (None, base), ("a", None)], "land string, name string")
    found = sorted((x.land, *sorted((x.shorter, x.longer)), x.edits) for x in similar_texts(frame, "land", "name", most).collect())
    pairs = [(g, *sorted((a, b)), edits(a, b)) for (g, a), (h, b) in combinations(sorted(set(rows)), 2) if g == h]
    assert found == sorted(p for p in pairs if p[3] <= most)
