"""Boilerplate lines on made-up hosts, against a plain count."""

from __future__ import annotations

from collections import Counter, defaultdict

from staylens.llm import quality
from tests.llm.test_documents import SCHEMA, prose


def article(seed: int) -> str:
    """Six distinct lines."""
    return "\n".join(prose(1000 * seed + i, 14).replace("\n", " ") for i in range(6))


def hosts() -> list[tuple]:
    """A host with a footer, a large one with ordinary short lines, one with copies of an article, and odd rows."""
    footer = "\nContact us\n  All rights kept by the owner "
    out = [(i, article(i) + footer, "footers") for i in range(60)] + [(99, "Contact us\nall rights kept by the owner", "footers")]
    out += [(200 + i, article(200 + i) + ("\nThe end." if i % 20 == 0 else "") + f"\n{i % 3}", "large") for i in range(300)]
    base = article(600).split("\n")
    out += [(600 + i, "\n".join([*base[: i % 6], f"changed {i}", *base[i % 6 + 1 :]]), "copies") for i in range(40)]
    out += [(700 + i, article(700 + i), "copies") for i in range(40)]
    out += [(800 + i, article(800) + footer, None) for i in range(30)]
    return [*out, (900, None, "footers"), (901, "", None), (None, article(901) + footer, "footers"), (1, article(1) + footer, "footers")]


def counted(rows: list[tuple]) -> dict[tuple, set[str]]:
    """The boilerplate lines of every host by definition."""
    size = Counter(host for _, _, host in rows)
    texts = {(host, text) for _, text, host in rows if text}
    lines = lambda text: [x.strip(" ").lower() for x in text.split("\n") if x.strip(" ")]

    def often(texts: set[tuple], allowed: dict | None = None) -> dict:
        count = Counter((host, line) for host, text in texts for line in set(lines(text)))
        found = defaultdict(set)
        for (host, line), n in count.items():
            if n >= max(10, 0.1 * size[host]) and (allowed is None or line in allowed[host]):
                found[host].add(line)
        return found

    first = often(texts)
    shared = lambda host, text: sum(len(x) for x in text.split("\n") if x.strip(" ").lower() in first[host])
    return often({(host, text) for host, text in texts if shared(host, text) <= 0.5 * len(text)}, first)


def test_boilerplate_equals_a_plain_count(spark):
    rows = hosts()
    expected = counted(rows)
    assert expected["footers"] == {"contact us", "all rights kept by the owner"}
    assert expected["large"] == {"0", "1", "2"}
    assert not expected["copies"]
    assert not expected[None]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cleaned = [(r.doc_id, r.text, r.source) for r in quality.clean_documents(frame).collect()]
    wanted = [
        (key, "\n".join(x for x in text.split("\n") if not x.strip(" ") or x.strip(" ").lower() not in expected[host]), host)
        for key, text, host in rows
        if text and key != 99
    ]
    assert sorted(cleaned, key=str) == sorted(wanted, key=str)
    judged = quality.judge_documents(frame).collect()
    assert sorted(str(r.doc_id) for r in judged if r.kept) == sorted(str(r[0]) for r in wanted)
    assert len(judged) == len(rows)


def test_columns_of_the_documents_may_have_any_name(spark):
    names = ["_key", "_row", "_lines", "_whole", "document", "text", "source"]
    frame = spark.createDataFrame([(i, "x", "y", "z", "d", article(i), "a") for i in range(3)], names)
    assert sorted(map(tuple, quality.clean_documents(frame, key="_key").collect())) == sorted(map(tuple, frame.collect()))
