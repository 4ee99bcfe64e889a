"""Find personal data: strict patterns, and a classifier for looser ones.

What a strict pattern finds and its check confirms is always personal data.
Looser spellings (``jane at example dot org``, ``(555) 010-4477``) are only
candidates. Three labelers vote on every find: the pattern's check, a gazetteer
of known endings, dialling codes and card issuers, and the words around it.
Expectation-maximisation estimates from all votes how far to trust each
labeler; the probabilities it gives train the classifier that decides.

Everything runs as Spark SQL expressions. Only counts per combination of votes
and per feature value reach the driver; both are fixed in number.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocklake.llm.columns import spare_name

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Strict patterns. Possessive repeats and look-behinds change no match; they
#: keep the time in proportion to the text, whatever it holds.
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![\w.])[a-z0-9_][a-z0-9._-]{0,63}(?: ?[(\[{]at[)\]}] ?| at )[a-z0-9-]{1,63}(?:(?: ?[(\[{]dot[)\]}] ?| dot |\.)[a-z0-9-]{1,63}){1,4}(?!\w)",
    "phone": r"(?<![\w+.,-])(?<![0-9][ )])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])(?! [0-9])",
}

#: Gazetteer: endings of hosts, first digits of card issuers.
TOP_DOMAINS = "com org net edu gov info io de fr es it nl uk us ca eu ch at be pl se no dk fi pt br mx jp cn in au".split()
CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6)"
#: Words before a find that speak for or against it.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|write|contact|reach|schreib|courriel|correo|contacto)\b",
    "ip": r"(?i)\b(?:ip|address|client|host|login|logged|from|adresse|direcci[oó]n)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|anruf|appel|t[eé]l|tel[eé]fono|m[oó]vil)\b",
}
COUNTER_CUES = r"(?i)(?:\b(?:version|release|isbn|issn|order|invoice|section|table|page|vol|total|sum|look|meet|arrive|was|is|are|were)\b|[$€£%#=/])"
NEARBY = 40


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at its matches: (gaps, hits), one gap more than hits."""
    return F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))


def _starts(lengths: Column) -> Column:
    """Sum of the lengths before each entry, by blocks, so that the time stays
    in proportion to their number."""
    step = 64
    add = lambda a, b: a + b
    total = lambda part: F.aggregate(part, F.lit(0), add)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / step).cast("int")), lambda b: total(F.slice(lengths, b * step + 1, step)))
    heads = F.aggregate(blocks, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    return _let(
        heads,
        lambda heads: F.transform(
            lengths, lambda _, i: F.get(heads, F.floor(i / step).cast("int")) + total(F.slice(lengths, i - i % step + 1, i % step))
        ),
    )


def _finds(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Array of finds of one pattern; positions count code points from 0."""

    def place(pieces: Column) -> Column:
        gaps, hits = pieces["gaps"], pieces["hits"]
        lengths = F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0)))
        return _let(
            _let(lengths, _starts),
            lambda starts: F.transform(
                hits,
                lambda hit, i: F.struct(
                    F.lit(kind).alias("kind"),
                    (starts[i] + F.length(gaps[i])).alias("start"),
                    (starts[i] + F.length(gaps[i]) + F.length(hit)).alias("end"),
                    hit.alias("found"),
                    F.when(F.length(gaps[i]) > NEARBY, F.substring(gaps[i], -NEARBY, NEARBY)).otherwise(gaps[i]).alias("before"),
                    F.substring(gaps[i + 1], 1, 1).alias("after"),
                    _check(kind, hit).alias("valid") if strict else F.lit(None).cast("boolean").alias("valid"),
                ),
            ),
        )

    none = F.array().cast(
        "array<struct<kind:string,start:int,end:int,found:string,before:string,after:string,valid:boolean>>"
    )
    pieces = F.transform(F.array(_pieces(text, pattern)), lambda p: F.when(F.size(p["hits"]) > 0, place(p)))[0]
    sign = {"email": "@", "phone": "+"}.get(kind) if strict else None
    return F.coalesce(F.when(F.contains(text, F.lit(sign)), pieces) if sign else pieces, none)


def _check(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(hit, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        # Luhn: from the right, every second digit is doubled, less 9 if above 9.
        single, double = (F.translate(F.reverse(digits), "0123456789", to) for to in ("0123456789", "0246813579"))
        value = lambda i: F.substring(F.when(i % 2 == 1, single).otherwise(double), i, F.lit(1)).cast("int")
        luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0
        return F.when(F.length(digits).between(16, 19), luhn).otherwise(False)
    return F.lit(True)


def _votes(find: Column) -> Column:
    """Each labeler's vote: 1 for, -1 against, 0 none."""
    kind, found = find["kind"], find["found"]
    ending = F.lower(F.regexp_extract(found, r"([A-Za-z0-9-]+)$", 1))
    vote = lambda yes: F.when(yes, 1).otherwise(-1)
    digits = F.regexp_replace(found, "[^0-9]", "")
    gazetteer = (
        F.when(kind == "email", vote(ending.isin(TOP_DOMAINS)))
        .when(kind == "card", vote(F.regexp_like(digits, F.lit(CARD_ISSUERS))))
        .when(kind == "ip", F.when(F.regexp_like(found, F.lit(r"^(?:0|127|255)\.")), -1).otherwise(0))
        .otherwise(F.when(F.length(digits).between(9, 13), 1).otherwise(-1))
    )
    cued = reduce(lambda c, k: c.when(kind == k, F.regexp_like(find["before"], F.lit(CUES[k]))), KINDS, F.when(F.lit(False), F.lit(False)))
    context = F.when(cued, 1).when(F.regexp_like(find["before"], F.lit(rf"{COUNTER_CUES}[^\w]*$")), -1).otherwise(0)
    check = F.when(find["valid"], 1).when(~find["valid"], -1).otherwise(0)
    return F.struct(check.alias("check"), gazetteer.alias("gazetteer"), context.alias("context"))


def _source(find: Column) -> Column:
    """The find's pattern: how often it is right is estimated for each."""
    return F.concat(F.when(find["valid"].isNull(), "loose ").otherwise(""), find["kind"])


def _features(find: Column) -> Column:
    """Feature values of a find, each from a small fixed set."""
    shown = lambda name, value: F.concat_ws(":", find["kind"], F.lit(name), value.cast("string"))
    sort = lambda c: F.when(F.coalesce(c, F.lit("")) == "", "none").when(F.regexp_like(c, F.lit(r"\w")), "word").when(F.regexp_like(c, F.lit(r"\s")), "space").otherwise("sign")
    votes = _votes(find)
    return F.array(
        F.concat(F.lit("source:"), _source(find)),
        shown("length", F.least(F.floor(F.length(find["found"]) / 4), F.lit(12))),
        shown("digits", F.least(F.length(F.regexp_replace(find["found"], "[^0-9]", "")), F.lit(20))),
        shown("before", sort(F.substring(find["before"], -1, 1))),
        shown("after", sort(find["after"])),
        F.concat(F.lit("gazetteer:"), votes["gazetteer"].cast("string")),
        F.concat(F.lit("context:"), votes["context"].cast("string")),
    )


@dataclass(frozen=True)
class SpanModel:
    """Log-odds that a find is personal data: a start value and one per feature value."""

    start: float
    weights: dict[str, float]

    def accepts(self, find: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        known = F.create_map(*(F.lit(x) for x in chain(*sorted(self.weights.items()))))
        weight = lambda total, f: total + F.coalesce(F.try_element_at(known, f), F.lit(0.0))
        return F.aggregate(_features(find), F.lit(self.start), weight) > 0


def reliabilities(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability of personal data for each (source, vote, vote, ...) combination.

    A labeler that votes is right with a chance that depends only on the truth;
    one that abstains says nothing. The estimates start from the majority of
    votes and are repeated until they settle.
    """
    belief = {key: 1 / (1 + math.exp(-2 * sum(key[1:]))) for key in counts}
    while True:
        found = defaultdict(lambda: 1.0)
        for key, n in counts.items():
            for truth, p in enumerate((1 - belief[key], belief[key])):
                found[key[0], truth] += n * p
                for labeler, vote in enumerate(key[1:]):
                    found[labeler, vote, truth] += n * p
        update = {}
        for key in counts:
            odds = math.log(found[key[0], 1] / found[key[0], 0])
            for labeler, vote in enumerate(key[1:]):
                if vote:
                    yes, no = (found[labeler, vote, t] / (found[labeler, 1, t] + found[labeler, -1, t]) for t in (1, 0))
                    odds += math.log(yes / no)
            update[key] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if max((abs(update[k] - belief[k]) for k in counts), default=0.0) < 1e-6:
            return update
        belief = update


def fit(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Learn from every find in ``docs``, without labelled examples."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    finds = docs.select(F.explode(F.concat(*_all_finds(text))).alias("find"))
    votes = _votes(F.col("find"))
    # One row for each combination of votes and feature values that occurs.
    table = (
        finds.select(_source(F.col("find")).alias("source"), votes.alias("v"), F.explode(_features(F.col("find"))).alias("feature"))
        .groupBy("source", "v", "feature")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    first = {}
    for r in table:
        if r.feature.startswith("source:"):
            first[(r.source, *r.v)] = r.n
    belief = reliabilities(first)
    weight = defaultdict(lambda: [1.0, 1.0])
    for r in table:
        p = belief[(r.source, *r.v)]
        weight[r.feature][0] += r.n * (1 - p)
        weight[r.feature][1] += r.n * p
    yes = 1 + sum(n * belief[k] for k, n in first.items())
    no = 1 + sum(n * (1 - belief[k]) for k, n in first.items())
    start = math.log(yes / no)
    return SpanModel(start, {f: math.log(b / a) - start for f, (a, b) in weight.items()})


def _all_finds(text: Column) -> list[Column]:
    strict = [_finds(text, k, STRICT[k], True) for k in KINDS]
    return strict + [_finds(text, k, p, False) for k, p in LOOSE.items()]


def with_spans(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` (replaced if there): arrays of
    (kind, start, end), by kind as in KINDS, then start; code points, end exclusive.

    ``base_spans`` are the confirmed finds of the strict patterns. ``spans`` adds
    the loose finds that the model accepts and that overlap none of them. NULL
    and empty texts have none.
    """
    docs = docs.drop(*(c for c in ("base_spans", "spans") if c != text_column))
    strict, loose = spare_name(docs, "strict"), spare_name(docs, "loose")
    text = F.coalesce(F.col(text_column), F.lit(""))
    finds = _all_finds(text)
    found = docs.select(
        *docs.columns,
        F.filter(F.concat(*finds[: len(KINDS)]), lambda f: f["valid"]).alias(strict),
        F.concat(*finds[len(KINDS) :]).alias(loose),
    )
    short = lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))
    apart = lambda f: ~F.exists(F.col(strict), lambda b: (b["start"] < f["end"]) & (f["start"] < b["end"]))
    found = found.withColumn(loose, F.concat(F.col(strict), F.filter(F.col(loose), lambda f: apart(f) & model.accepts(f))))
    both = F.col(loose)
    of_kind = lambda kind: F.array_sort(F.transform(F.filter(both, lambda f: f["kind"] == kind), short))
    by_kind = F.concat(*map(of_kind, KINDS))
    return found.select(*docs.columns, F.transform(strict, short).alias("base_spans"), by_kind.alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` with every find replaced by its kind, such as ``<EMAIL>``.

    Kinds are replaced one after the other, so a find inside another kind's find
    goes with it. NULL stays NULL.
    """

    def replaced(text: Column, kind: str, pattern: str, strict: bool) -> Column:
        def join(pieces: Column) -> Column:
            def one(gap: Column, i: Column) -> Column:
                hit = F.get(pieces["hits"], i)
                find = F.struct(
                    F.lit(kind).alias("kind"),
                    hit.alias("found"),
                    F.when(F.length(gap) > NEARBY, F.substring(gap, -NEARBY, NEARBY)).otherwise(gap).alias("before"),
                    F.substring(F.get(pieces["gaps"], i + 1), 1, 1).alias("after"),
                    F.lit(None).cast("boolean").alias("valid"),
                )
                decided = _check(kind, hit) if strict else model.accepts(find)
                return F.concat(gap, F.when(hit.isNull(), "").when(decided, f"<{kind.upper()}>").otherwise(hit))

            return F.array_join(F.transform(pieces["gaps"], one), "")

        return F.when(F.regexp_like(text, F.lit(pattern)), _let(_pieces(text, pattern), join)).otherwise(text)

    for patterns, strict in ((STRICT, True), (LOOSE, False)):
        for kind, pattern in patterns.items():
            docs = docs.withColumn(text_column, replaced(F.col(text_column), kind, pattern, strict))
    return docs
