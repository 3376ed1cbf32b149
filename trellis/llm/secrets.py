"""Find credentials in texts through an inverted index of trigrams."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.arrays import let, scan

MOST_LITERALS = 64  # a fragment with more spellings than this puts no condition on a text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts, and the least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("platform", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 24),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text that matches `pattern` must hold: for every entry, all trigrams of one alternative.

    Fixed pieces of the pattern are spelled out in lower case; where it allows anything else, a new piece
    begins.  An empty list means that the pattern has no mandatory trigram.
    """
    pieces: list[set[str]] = []
    last = _spell(re._parser.parse(pattern), {""}, pieces)
    query = []
    for piece in [*pieces, last]:
        if all(len(text) >= 3 for text in piece):
            query.append([frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(piece)])
    return query


def _spell(items, texts: set[str], pieces: list[set[str]]) -> set[str]:
    """Extend the fixed `texts` before `items` by what follows; finished pieces go to `pieces`."""
    for kind, value in items:
        name, more = str(kind), None
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "SUBPATTERN":
            inner: list[set[str]] = []
            more = _spell(value[3], {""}, inner)
            more = None if inner else more
        elif name == "BRANCH":
            branches = [([], branch) for branch in value[1]]
            spelled = [_spell(branch, {""}, inner) for inner, branch in branches]
            more = None if any(inner for inner, _ in branches) else set().union(*spelled)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = []
            more = _spell(value[2], {""}, inner) | {""}
            more = None if inner else more
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        if more is not None and len(texts) * len(more) <= MOST_LITERALS:
            texts = {a + b for a, b in product(texts, more)}
        else:
            pieces.append(texts)
            texts = {""}
    return texts


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """`doc_id, kinds`: the rules whose trigram query a document fulfils, by intersecting postings."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    needed = sorted({t for query in queries.values() for piece in query for text in piece for t in text})
    low = F.col("low")  # a column of its own, so each text is lowered once and not once per trigram
    held = F.filter(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in needed]), lambda t: t.isNotNull())
    postings = docs.select("doc_id", F.lower("text").alias("low")).select("doc_id", F.explode(held).alias("trigram"))
    grams = F.col("trigrams")
    every = lambda text: F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(text)]), grams)) == 0

    def fulfilled(query: list[list[frozenset[str]]]) -> Column:
        out = F.lit(True)
        for piece in query:
            one = F.lit(False)
            for text in piece:
                one = one | every(text)
            out = out & one
        return out

    kinds = F.filter(F.array(*[F.when(fulfilled(queries[r.kind]), F.lit(r.kind)) for r in rules]), lambda k: k.isNotNull())
    return postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams")).select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def _spans(rule: Rule, order: int) -> Column:
    """Matches of a rule as `start, kind_order, end, kind` in characters, without those that are too short.

    The pattern cuts the text into what lies between matches; running lengths give the places.
    """
    match = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else match
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), match.alias("match"), value.alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return end, F.when(F.length(part["value"]) >= rule.least, span).otherwise(F.array().cast(SPANS))

    return let(parts, lambda p: scan(p, F.lit(0), SPANS, step))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of likely credentials in every text.

    Postings list the documents that hold each trigram some rule needs.  Intersecting them leaves few
    candidates per rule, and only those are searched with the rule's pattern.  A rule without a
    mandatory trigram, such as long hexadecimal numbers, searches every text.

    Returns one row per row of `docs` (`doc_id`, `text`; other columns are ignored): `doc_id, spans`, an
    array of `start, kind_order, end, kind` sorted by start and order of the rules.  Positions count
    characters, with exclusive end.  Matches of one rule do not overlap, those of several may.  NULL and
    empty texts have no spans.  Rows that share a `doc_id`, NULL included, each get their own spans.
    """
    docs = docs.select("doc_id", "text")
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = candidates(docs, indexed).toDF("_id", "kinds")
    rows = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left").drop("_id")
    spans = []
    for order, rule in enumerate(rules):
        wanted = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(_long(rule))
        spans.append(F.when(wanted, _spans(rule, order)).otherwise(F.array().cast(SPANS)))
    return rows.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def _long(rule: Rule) -> str:
    """The pattern of a rule that ends in a free repeat, asking for its least length at once."""
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.group == 0 and rule.pattern.endswith("]+") else rule.pattern


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
