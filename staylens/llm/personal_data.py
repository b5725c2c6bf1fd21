"""Personal data in documents: plain rules, and a classifier trained without labels.

Plain rules find mail addresses, IP addresses, card numbers and phone numbers.  Wider
patterns add what such rules miss: phone numbers without a country code, hidden mail
addresses, account numbers and secrets in settings.  Much that fits these is harmless,
and nobody has labelled it.  So five labelers vote on every span: its form, a checksum or
similar check, gazetteers, the words before it and the signs around it.
Expectation-maximisation estimates how reliable each labeler is and how likely each span
is personal data.  With these probabilities a naive Bayes classifier is trained on the
spans' shapes and surroundings, and it decides on the wider spans.

All of it is column expressions and counts.  The driver sees counts by vote and by hashed
feature, whose number is fixed, and no texts.

Results for odd input: a null or empty text has no spans; a null key stays null; rows that
are there twice are both returned; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import work_dir

#: In the order in which spans that start together are listed; plain rules exist for the first four.
KINDS = ("email", "ip", "card", "phone", "account", "secret")
EMAIL, IP, CARD, PHONE, ACCOUNT, SECRET = range(len(KINDS))

# Quantifiers that give nothing back (++) keep long runs of digits or letters linear; a match starts
# where its run starts or where the last match ended.
_NAME = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_LABEL = r"[A-Za-z0-9-]++"
_OPEN, _CLOSE = r" ?[\[({] ?", r" ?[\])}] ?"
PATTERNS = {
    "email": rf"{_NAME}@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "digits": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local": r"\+?\(?(?<![0-9])[0-9]++(?:[\x20().-]{1,3}+[0-9]++)++",
    "hidden": rf"{_NAME}{_OPEN}(?:at|AT|@){_CLOSE}{_LABEL}(?:(?:\.|{_OPEN}(?:dot|DOT|\.){_CLOSE}){_LABEL})++",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|(?:api|access|private)[ _-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[a-z0-9_/+.~-]{8,}+",
}
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"

#: Gazetteers: top-level domains, country calling codes, first digits of card issuers.
DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|us|ca|br|mx|in|cn|jp|au"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[058]|9[679])[0-9]"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6(?:011|4|5)"
#: Words before a span that announce personal data, or something harmless.
ANNOUNCING = "mail|contact|phone|tel|mobile|call|fax|card|visa|account|iban|passport|address|login|host|user"
HARMLESS = "version|isbn|issn|order|invoice|page|section|article|figure|table|total|price|doi|date"

LABELERS = ("form", "check", "gazetteer", "words before", "signs around")
VOTES = 3  # against, none, for
FEATURES = ("votes", "shape", "word before", "signs around")
#: Values of each feature; votes have a number each, the others are hashed.
BUCKETS = 2048
#: Characters before a span in which announcing words count.
CONTEXT = 40
BLOCK = 256  # sizes added up at once


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _running_totals(sizes: Column) -> Column:
    """Zero, then the sum of the first one, two, ... sizes; in blocks, so that long arrays are seldom copied."""

    def with_next(totals: Column, size: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + size))

    def with_block(totals: Column, start: Column) -> Column:
        block = F.aggregate(F.slice(sizes, start, BLOCK), F.array(F.element_at(totals, -1)), with_next)
        return F.concat(totals, F.slice(block, 2, BLOCK))

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    return F.aggregate(starts, F.array(F.lit(0)), with_block)


def _spans(rows: DataFrame) -> DataFrame:
    """Adds to ``text``, for each pattern, its matches: ``value, start, end, before, after``."""
    text = F.col("text")
    worth = {
        "email": F.contains(text, F.lit("@")),
        "phone": F.contains(text, F.lit("+")),
        "hidden": text.rlike(rf"{_OPEN}(?:at|AT|@){_CLOSE}"),
        "secret": F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")),
    }
    none = F.array().cast("array<string>")
    found = {n: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for n, p in PATTERNS.items()}
    rows = rows.withColumns({f"{n}_values": F.when(worth[n], x).otherwise(none) if n in worth else x for n, x in found.items()})
    # What stands between the matches gives their positions.
    rows = rows.withColumns(
        {f"{n}_gaps": F.when(F.size(f"{n}_values") > 0, F.split("text", p, -1)).otherwise(none) for n, p in PATTERNS.items()}
    )
    rows = rows.withColumns(
        {
            f"{n}_sizes": F.zip_with(f"{n}_values", f"{n}_gaps", lambda v, g: F.coalesce(F.length(v), F.lit(0)) + F.length(g))
            for n in PATTERNS
        }
    )
    rows = rows.withColumns({f"{n}_totals": _running_totals(F.col(f"{n}_sizes")) for n in PATTERNS})

    def matches(n: str) -> Column:
        values, gaps, totals = (F.col(f"{n}_{x}") for x in ("values", "gaps", "totals"))
        ends, after = (F.slice(x, 2, F.size(values)) for x in (totals, gaps))
        together = F.arrays_zip(values.alias("value"), ends.alias("end"), gaps.alias("before"), after.alias("after"))
        return F.transform(
            F.filter(together, lambda m: m["value"].isNotNull()),
            lambda m: F.struct(
                m["value"].alias("value"),
                (m["end"] - F.length(m["value"])).alias("start"),
                m["end"].alias("end"),
                F.right(m["before"], F.lit(CONTEXT)).alias("before"),
                F.left(m["after"], F.lit(1)).alias("after"),
            ),
        )

    return rows.withColumns({n: matches(n) for n in PATTERNS})


def _candidate(m: Column, kind: Column, base: bool | Column, value: Column | None = None) -> Column:
    """A match as a span of personal data; ``kind`` is null for what is none."""
    value = m["value"] if value is None else value
    return F.struct(
        (m["end"] - F.length(value)).alias("start"),
        kind.alias("kind"),
        m["end"].alias("end"),
        (F.lit(base) if isinstance(base, bool) else base).alias("base"),
        value.alias("value"),
        m["before"].alias("before"),
        m["after"].alias("after"),
    )


def _long_number(m: Column) -> Column:
    digits = _digits(m["value"])
    valid = F.call_function("luhn_check", digits)
    kind = F.when(valid, F.lit(CARD)).otherwise(F.lit(ACCOUNT))
    return _candidate(m, F.when(F.length(digits) <= 19, kind), valid)


def _local_number(m: Column) -> Column:
    value = m["value"]
    fits = ~F.startswith(value, F.lit("+")) & F.length(_digits(value)).between(7, 11) & ~value.rlike(_IP)
    return _candidate(m, F.when(fits, F.lit(PHONE)), False)


READERS = {
    "email": lambda m: _candidate(m, F.lit(EMAIL), True),
    "ip": lambda m: _candidate(m, F.when(m["value"].rlike(_IP), F.lit(IP)), True),
    "digits": _long_number,
    "phone": lambda m: _candidate(m, F.when(F.length(_digits(m["value"])).between(9, 15), F.lit(PHONE)), True),
    "local": _local_number,
    "hidden": lambda m: _candidate(m, F.lit(EMAIL), False),
    "secret": lambda m: _candidate(m, F.lit(SECRET), False, F.regexp_extract(m["value"], "[A-Za-z0-9_/+.~-]+$", 0)),
}


def _for(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(-1))


def _against(condition: Column) -> Column:
    return F.when(condition, F.lit(-1)).otherwise(F.lit(0))


def _by_kind(kind: Column, votes: dict[int, Column]) -> Column:
    return reduce(lambda out, x: out.when(kind == x[0], x[1]), votes.items(), F.when(F.lit(False), F.lit(0))).otherwise(F.lit(0))


def _votes(c: Column) -> list[Column]:
    """What each of the labelers says about a span: -1 against, 0 nothing, 1 for."""
    kind, value, digits = c["kind"], c["value"], _digits(c["value"])
    grouped = _for(value.rlike("^(?:[0-9]{4}[ -]?){3}[0-9]{1,7}$|^[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}$"))
    dated = value.rlike(r"^(?:19|20)[0-9]{2}[.-][0-9]|[.-](?:19|20)[0-9]{2}$|^[0-9]{1,3}(?:\.[0-9]{3})+$")
    form = {
        EMAIL: _for(value.rlike(r"[.\])} ][A-Za-z]{2,}$")),
        IP: _for(~value.rlike(r"(?:^|\.)0[0-9]")),
        CARD: grouped,
        PHONE: F.when(dated, F.lit(-1)).when(value.rlike("[0-9]{3}[ .-]?[0-9]{3,4}$"), F.lit(1)).otherwise(F.lit(0)),
        ACCOUNT: grouped,
        SECRET: _for(value.rlike("[0-9]") & value.rlike("[A-Za-z]")),
    }
    check = {
        EMAIL: _for(F.length(value) <= 254),
        IP: _for(value.rlike(r"^0*(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.")),
        CARD: F.lit(1),
        PHONE: _for(F.length(digits) >= 10),
        ACCOUNT: _for(~digits.rlike(r"^1[0-9]{12}$|([0-9])\1{5}")),  # times in milliseconds, round numbers
        SECRET: _for(F.size(F.array_distinct(F.split(value, ""))) >= 10),
    }
    gazetteer = {
        EMAIL: F.when(value.rlike(rf"(?i)[.\])}} ](?:{DOMAINS})$"), F.lit(1)).otherwise(F.lit(0)),
        IP: _against(value.rlike(r"^(?:0|10|127|192\.168)\.")),
        CARD: _for(digits.rlike(f"^(?:{ISSUERS})")),
        PHONE: F.when(F.startswith(value, F.lit("+")), _for(value.rlike(rf"^\+(?:{CALLING_CODES})"))).otherwise(F.lit(0)),
        SECRET: _against(value.rlike("(?i)^(?:example|changeme|password|your|x{4})")),
    }
    before = F.lower(c["before"])
    words = F.when(before.rlike(rf"\b(?:{HARMLESS})\W{{0,4}}$"), F.lit(-1)).when(before.rlike(ANNOUNCING), F.lit(1)).otherwise(F.lit(0))
    joined = c["before"].rlike(r"[\w/=#-]$") | c["after"].rlike(r"[\w/=]")
    return [*(_by_kind(kind, x) for x in (form, check, gazetteer)), words, _for(~joined)]


def _features(c: Column) -> Column:
    """The span's votes as a number, and its shape and surroundings hashed."""
    votes = reduce(lambda out, vote: out * VOTES + vote + 1, _votes(c), c["kind"])
    shape = F.regexp_replace(F.regexp_replace(c["value"], "[0-9]", "9"), r"\p{L}+", "a")
    word = F.lower(F.regexp_extract(c["before"], r"(\w+)\W*$", 1))
    signs = F.concat(F.right(c["before"], F.lit(1)), F.lit(" "), c["after"])
    return F.array(votes, *(F.pmod(F.xxhash64(c["kind"], x), F.lit(BUCKETS)).cast("int") for x in (shape, word, signs)))


def _candidates(rows: DataFrame) -> DataFrame:
    """``key`` and its ``spans`` in order: those of the plain rules (``base``), and all that may be personal data."""
    every = F.flatten(F.array(*(F.transform(n, read) for n, read in READERS.items())))
    ordered = F.sort_array(F.filter(every, lambda c: c["kind"].isNotNull()))
    known = ("start", "kind", "end", "base", "value")
    return _spans(rows).select(
        "key", F.transform(ordered, lambda c: F.struct(*(c[x].alias(x) for x in known), _features(c).alias("features"))).alias("spans")
    )


def estimated(counts: dict[int, int], rounds: int = 60) -> dict[int, float]:
    """How likely a span with the given votes is personal data, by expectation-maximisation.

    ``counts`` has the number of spans for each combination of kind and votes.  Each kind
    has its own share of personal data; how often a labeler that votes is right holds for
    all kinds.  The start, and a few votes added to the counts, take labelers to be right
    more often than not.
    """
    votes = {code: [code // VOTES**i % VOTES - 1 for i in reversed(range(len(LABELERS)))] for code in counts}
    kinds = {code: code // VOTES ** len(LABELERS) for code in counts}
    added = {True: 8, False: 2}  # votes for personal data, of ten
    favour = {y: [added[y] / 10 for _ in LABELERS] for y in added}
    shares = dict.fromkeys(kinds.values(), 0.5)
    likely: dict[int, float] = {}
    for _ in range(rounds):
        for code, vote in votes.items():
            chance = {y: math.prod(f if v > 0 else 1 - f for f, v in zip(favour[y], vote, strict=True) if v) for y in added}
            share = shares[kinds[code]]
            likely[code] = share * chance[True] / (share * chance[True] + (1 - share) * chance[False])
        for y in added:
            weights = {code: n * (likely[code] if y else 1 - likely[code]) for code, n in counts.items()}
            for i in range(len(LABELERS)):
                for_it, against = (sum(w for code, w in weights.items() if votes[code][i] == v) for v in (1, -1))
                favour[y][i] = (for_it + added[y]) / (for_it + against + 10)
        for kind in shares:
            mine = [code for code in counts if kinds[code] == kind]
            shares[kind] = (1 + sum(counts[c] * likely[c] for c in mine)) / (2 + sum(counts[c] for c in mine))
    return likely


def _constants(values: Iterable[float]) -> Column:
    """An array of numbers, given as one text: thousands of single literals would be slow to plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def trained(spans: DataFrame) -> tuple[float, list[list[float]]]:
    """Bias and weights of a naive Bayes classifier; ``spans`` has a row of ``features`` for each span.

    A value's weight is how much the odds of personal data grow with it.  Values that are
    rare or unseen keep a weight near zero.
    """
    votes = F.col("features")[0]
    counts = {r[0]: r[1] for r in spans.groupBy(votes).count().collect()}
    likely = estimated(counts)
    chance = F.element_at(_constants(likely.get(i, 0.5) for i in range(BUCKETS)), votes + 1)
    sums = spans.select(chance.alias("yes"), F.posexplode("features")).groupBy("pos", "col").agg(F.sum("yes"), F.count("*")).collect()
    yes = sum(n * likely[c] for c, n in counts.items()) + 1
    no = sum(counts.values()) + 2 - yes
    bias, share = math.log(yes / no), yes / (yes + no)
    weights = [[0.0] * BUCKETS for _ in FEATURES]
    for feature, value, good, n in sums:
        weights[feature][value] = math.log((good + share) / (n - good + 1 - share)) - bias
    return bias, weights


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """The personal data in each document, one row per document: ``key`` and ``spans``.

    A span has ``kind, start, end`` (code points, end exclusive), its ``text``, whether a
    plain rule found it (``base``) and the classifier's ``probability``.  Spans of plain
    rules are always listed, others from ``min_probability`` on.
    """
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    spark = documents.sparkSession
    found = _candidates(rows)
    found.write.parquet(folder := work_dir(spark, "spans"))
    found = spark.read.schema(found.schema).parquet(folder)
    bias, weights = trained(found.select(F.explode("spans").alias("span")).select("span.features"))
    known = F.array(*map(_constants, weights))

    def judged(c: Column) -> Column:
        odds = reduce(Column.__add__, (F.element_at(known[i], c["features"][i] + 1) for i in range(len(FEATURES))), F.lit(bias))
        names = F.array(*map(F.lit, KINDS))
        return F.struct(
            F.element_at(names, c["kind"] + 1).alias("kind"),
            c["start"].alias("start"),
            c["end"].alias("end"),
            c["value"].alias("text"),
            c["base"].alias("base"),
            (1 / (1 + F.exp(-odds))).alias("probability"),
        )

    kept = F.filter(F.transform("spans", judged), lambda c: c["base"] | (c["probability"] >= min_probability))
    return found.select(F.col("key").alias(key), kept.alias("spans"))


def counted(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda c: c["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")
