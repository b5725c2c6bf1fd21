"""Personal data in small made-up texts: plain rules against plain scans, the classifier against known answers."""

from __future__ import annotations

import random
import re

from staylens.llm import personal_data

SCHEMA = "doc_id long, text string, key string"
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def fits(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(x) <= 255 for x in value.split(".") if kind == "ip"),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def scanned(text: str) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, rule in enumerate(RULES.values()) for m in re.finditer(rule, text)]
    names = [*RULES]
    return [(names[k], a, b) for a, k, b in sorted(found) if fits(names[k], text[a:b])]


def texts() -> list[str | None]:
    """Made-up data in odd places, texts that tempt patterns to go back far, and random signs."""
    r = random.Random(3)
    odd = [None, "", "a@b.c_d@e.f", "x@@y.z a@b..c a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 00001.2.3.04", "é𝄞 ü@b.de 𝄞a@b.de"]
    odd += ["4111 1111-1111 1111", "4111  1111 1111 1111", "+49 (30) 1234.5678-9) +1+23 456 789 01", "+1 " + " " * 5000 + "x"]
    odd += ["1" * 3000, "a" * 3000 + "@", "a@" + "b." * 2000 + "c", "1 " * 2000, "1." * 2000]
    odd += [" ".join(f"u{i}@mail.example.com, +1 (555) 010-{i:04d}" for i in range(700))]
    return [*odd, *("".join(r.choice("ab1234567890.-+@ ()é") for _ in range(r.randrange(400))) for _ in range(300))]


def test_plain_rules_equal_plain_scans(spark):
    given = texts()
    rows = [(i, text, "made up") for i, text in enumerate(given)]
    found = personal_data.personal_data(spark.createDataFrame([*rows, (None, "a@b.de", None)], SCHEMA).repartition(3)).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in found} == {
        None: [("email", 0, 6)],
        **{i: scanned(text or "") for i, text, _ in rows},
    }
    assert all(s.text == given[r.doc_id][s.start : s.end] for r in found if r.doc_id is not None for s in r.spans)


def test_long_runs_take_linear_time(spark):
    """Made-up texts of a million characters on which careless patterns try every start, or nest too deeply."""
    n = 1_000_000
    runs = ["1" * n, "a" * n + "@", "a@" + "b." * (n // 2) + "c", "1 " * (n // 2), "1.x" * (n // 3), "+1 " + " " * n, "token=" + "x" * n]
    found = personal_data.personal_data(spark.createDataFrame([(i, x, "") for i, x in enumerate(runs)], SCHEMA)).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in found} == {
        i: [("email", 0, n + 3)] if i == 2 else [] for i in range(len(runs))
    }


def test_classifier_agrees_with_known_answers(spark):
    """Spans that no plain rule finds: made-up data to be found, and numbers that only look alike."""
    r = random.Random(8)
    n = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    secret = lambda: "".join(r.choice("0123456789abcdef") for _ in range(32))
    real = [
        lambda: f"call me at 555-{n(3)}-{n(4)} tonight",
        lambda: f"my phone ({n(3)}) {n(3)}-{n(4)} is new",
        lambda: f"write to kim{n(2)} [at] example [dot] com please",
        lambda: f'set token = "{secret()}" here',
    ]
    harmless = [
        lambda: f"on {r.randrange(1990, 2030)}-{r.randrange(10, 13)}-{r.randrange(10, 29)} it rained",
        lambda: f"a total: {r.randrange(1, 999)}.{n(3)}.{n(3)} pieces",
        lambda: f"see order {n(3)}-{n(2)}-{n(3)}/x for it",
    ]
    plain = [lambda: f"mail a{n(2)}@example.com or +1 (555) {n(3)}-{n(4)} or card 4111 1111 1111 1111"]
    rows = [(i, r.choice(real + harmless + plain)(), "") for i in range(1200)]
    answers = {i: not re.search(r"rained|pieces|order", text) for i, text, _ in rows}
    found = {r.doc_id: len(r.spans) > 0 for r in personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[i] == answers[i] for i in answers) >= 0.95 * len(answers)


def test_no_documents(spark):
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
