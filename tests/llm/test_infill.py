"""Fill-in-the-middle texts on small made-up texts, against plain slicing."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staylens.llm import infill

SCHEMA = "doc_id long, text string, output string"


def texts() -> list[tuple]:
    """ASCII, mixed and Asian texts beyond one block, and odd ones."""
    r = random.Random(4)
    mixed = "".join(r.choice("abé 世\n𝄞ü") for _ in range(70_000))
    plain = ["", None, "a", "é", "世界", "has <S> inside", "x" * 65_536, "x" * 70_000 + "é", mixed, "世" * 50_000, "\n\n", " a  b "]
    rows = [(i, t, "made up") for i, t in enumerate(plain)]
    return [*rows, *((100 + i, mixed[i : 40 + 3 * i], "made up") for i in range(150)), (7, "twice", None), (7, "twice", None)]


def expected(key: int, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in infill.MARKERS) or h[2] % 100 >= 90:
        return (key, len(text), "plain", None, None, text)
    if h[3] % 100 < 20:
        return (key, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (key, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_equals_plain_slicing_and_is_restored(spark):
    made = infill.infilled(spark.createDataFrame(texts(), SCHEMA)).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in made.collect()), key=str)
    assert found == sorted(((*expected(k, t), t or "") for k, t, _ in texts()), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_boundaries_equal_a_list(unit):
    blanks = b" \t\n\v\f\r"

    def begins(data: bytes, i: int) -> bool:
        if unit == "characters":
            return data[i] & 0xC0 != 0x80
        return data[i - 1] == 10 if unit == "lines" else data[i - 1] in blanks and data[i] not in blanks

    kinds = set()
    for _, text, _ in texts()[:40]:
        data = (text or "").encode()
        at = sorted({0, len(data), *(i for i in range(1, len(data)) if begins(data, i))})
        found = infill.Boundaries(data, unit)
        kinds |= {type(x).__name__ for x in found.blocks}
        assert len(found) == len(at)
        assert [found.select(i) for i in range(0, len(at), max(1, len(at) // 50))] == at[:: max(1, len(at) // 50)]
        assert found.select(len(at) - 1) == len(data)
    assert len(kinds) == 3 or unit != "characters"


def test_words_stay_whole_and_markers_are_checked(spark):
    rows = [(i, "one two  three\nfour ", "") for i in range(60)] + [(None, "one two", "")]
    made = infill.infilled(spark.createDataFrame(rows, SCHEMA), plain_percent=0, unit="words", markers=("[pre]", "[suf]", "[mid]"))
    for row in made.collect():
        parts = row.output.replace("[pre]", "|").replace("[suf]", "|").replace("[mid]", "|").split("|")
        assert all(not p or p[-1] in " \n" or p.endswith("two") for p in parts)
    assert infill.infilled(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        infill.infilled(made, markers=("aba", "b", "c"))
