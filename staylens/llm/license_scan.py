"""License notices in documents.

One Aho-Corasick automaton finds identifier tags and notice phrases in a single
pass over the words of a text.  The expression that follows an identifier tag
(``MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)``) goes
through a shunting-yard parser and is evaluated to the restriction that it leaves.

Words are runs of digits, letters a-z (after A-Z is lower-cased) and characters
beyond ASCII; phrases match whole words that stand one after the other.

Results for odd input: a null or empty text has no words and no labels, and its
score is 0; repeated rows each give a row; overlapping phrases all count; an
expression with unbalanced brackets or missing operands is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases whose places are counted, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases that add a label.
PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "unlicense": "public-domain",
    "no part of this publication may be reproduced": "reserved",
    "proprietary and confidential": "reserved",
}
TAG = "spdx license identifier"
#: How far a license restricts reuse, from 0 (none) to 1 (no reuse), by the start of its identifier.
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}
UNKNOWN = 0.6
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_EXPRESSION = re.compile(r"SPDX-License-Identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")


def family(identifier: str) -> str:
    """The label of an identifier: the longest known start, or the identifier itself in lower case."""
    low = identifier.lower()
    return max((k for k in RESTRICTION if re.match(re.escape(k) + r"(?![a-z])", low)), key=len, default=low)


def postfix(expression: str) -> list[str]:
    """An expression's licenses and operators in postfix order (shunting-yard).

    Reading stops at the first token that cannot continue the expression, such as
    the end mark of a comment.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = False
    for token in _TOKEN.findall(expression):
        low = token.lower()
        if low in PRECEDENCE:
            if not operand:
                break
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[low]:
                out.append(waiting.pop())
            waiting.append(low)
            operand = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif operand:
            break
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand = True
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels of an expression and the restriction that it leaves.

    ``or`` leaves the freer choice, ``and`` the stricter of both; an exception
    added by ``with`` halves the restriction.  Without any license: no value.
    """
    labels: set[str] = set()
    values: list[tuple[float, str]] = []
    for token in postfix(expression):
        if token in PRECEDENCE:
            if len(values) < 2:
                continue
            (right, _), (left, name) = values.pop(), values.pop()
            values.append((left / 2 if token == "with" else min(left, right) if token == "or" else max(left, right), name))
        else:
            values.append((RESTRICTION.get(family(token), UNKNOWN), token))
    exceptions = {x.lower() for x in re.findall(r"\bwith\s+([\w.+-]+)", expression, re.I)}
    labels |= {family(x) for x in postfix(expression) if x not in PRECEDENCE and x.lower() not in exceptions}
    return labels, max((v for v, _ in values), default=None)


def _automaton(notices: dict[str, str], phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*notices, *phrases, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, found: ahocorasick.Automaton, notices: dict[str, str], phrases: dict[str, str]) -> tuple:
    """Word count, places of notices (count, first and last word), labels of notices, all labels, score."""
    words = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    if not words:
        return 0, 0, None, None, "", "", 0.0
    line = f" {b' '.join(words).decode()} "
    places, base, labels, scores, tagged = [], set(), set(), [], False
    at = word = 0
    for end, phrase in found.iter(line):
        start = end - len(phrase) - 1  # of the space before the first word
        if phrase in notices:
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(notices[phrase])
        elif phrase == TAG:
            tagged = True
            continue
        label = notices.get(phrase) or phrases[phrase]
        labels.add(label)
        scores.append(RESTRICTION.get(label, UNKNOWN))
    if tagged:
        for match in _EXPRESSION.finditer(text or ""):
            named, score = evaluate(match[1])
            labels |= named
            scores += [] if score is None else [score]
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        max(scores, default=0.0),
    )


def scan_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: dict[str, str] = NOTICES,
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """One row per document: its words, the places of notices, labels and a restriction score from 0 to 1."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _automaton(notices, phrases)
        for batch in batches:
            rows = [scan(x.as_py(), found, notices, phrases) for x in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *names])

    narrow = documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string").alias("_text"))
    schema = (
        f"`{key}` {narrow.schema[0].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return narrow.mapInArrow(read, schema)
