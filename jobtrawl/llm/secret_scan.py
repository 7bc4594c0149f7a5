"""Find secrets with a trigram index in front of the regular expressions.

A text can only match a rule if it holds certain trigrams. Which ones is derived
from the rule's regular expression, as an AND of ORs of ANDs. The index lists, for each
such trigram, the texts that hold it; intersecting these postings gives the texts that
a rule has to read. A rule without mandatory trigrams reads every text.

Matches are leftmost and non-overlapping per kind, given as code point offsets
with an exclusive end. Defined results: null and empty texts hold nothing;
texts that occur repeatedly share their postings, and each row gets its spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.llm.text import bind, text_key, totals_before

MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """``least`` characters are needed in ``group``; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def mandatory_trigrams(pattern: str) -> list[list[list[str]]]:
    """The trigram query of a regular expression, in lower case.

    A matching text holds, for every item of the outer list, all trigrams of at
    least one of its alternatives. An empty list demands nothing.
    """
    query: list[list[list[str]]] = []

    def flush(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            query.append(sorted([t[i:i + 3] for i in range(len(t) - 2)] for t in texts))

    def known(node) -> set[str] | None:
        """All texts that a part of the expression can match, if they are few."""
        kind, value = node
        if kind is regex_parser.LITERAL:
            return {chr(value).lower()}
        if kind is regex_parser.IN:
            if all(k is regex_parser.LITERAL for k, _ in value):
                return {chr(c).lower() for _, c in value}
        elif kind is regex_parser.SUBPATTERN:
            return sequence(value[-1])
        elif kind is regex_parser.BRANCH:
            options = [sequence(x) for x in value[1]]
            return None if None in options else set().union(*options)
        elif kind is regex_parser.MAX_REPEAT and value[:2] == (0, 1):
            inner = sequence(value[2])
            return None if inner is None else inner | {""}
        return None

    def sequence(nodes) -> set[str] | None:
        texts = {""}
        for node in nodes:
            options = known(node)
            if options is None or len(options) * len(texts) > MOST_ALTERNATIVES:
                return None
            texts = {a + b for a in texts for b in options}
        return texts

    run = {""}
    for node in regex_parser.parse(pattern):
        options = known(node)
        if options is None or len(options) * len(run) > MOST_ALTERNATIVES:
            flush(run)
            run = options if options is not None and len(options) <= MOST_ALTERNATIVES else {""}
        else:
            run = {a + b for a in run for b in options}
    flush(run)
    return query


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, key)``: the texts ``(key, text)`` that hold each trigram."""
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("low"), t))
    return low.select("key", F.explode(held).alias("trigram")).distinct()


def find_candidates(postings: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """``(key, kinds)``: the rules whose trigram query a text satisfies."""
    def holds(query: list[list[list[str]]]) -> Column:
        every = F.lit(True)
        for alternatives in query:
            some = F.lit(False)
            for trigrams in alternatives:
                some = some | (F.size(F.array_except(F.array(*[F.lit(t) for t in trigrams]), F.col("held"))) == 0)
            every = every & some
        return every

    held = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select(F.col("key").alias("_key"), kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """``array<(start, rank, end)>`` of a rule's matches. The pieces between the
    matches and the matches themselves add up to the offsets."""
    pattern = F.lit(rule.pattern)
    parts = F.zip_with(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")))
    if rule.group:
        parts = F.zip_with(parts, F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda p, g: F.struct(
            p.gap.alias("gap"), p.length.alias("length"), F.length(g).alias("counted")))
    else:
        parts = F.transform(parts, lambda p: F.struct(
            p.gap.alias("gap"), p.length.alias("length"), p.length.alias("counted")))
    parts = F.filter(parts, lambda p: p.length.isNotNull())
    spans = bind(parts, lambda all_: F.zip_with(
        all_, totals_before(F.transform(all_, lambda p: p.gap + p.length)), lambda p, at: F.struct(
            (at + p.gap).alias("start"), F.lit(rank).alias("rank"),
            (at + p.gap + p.length).alias("end"), p.counted.alias("counted"))))
    return F.filter(spans, lambda s: s.counted >= rule.least)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(row, spans)`` per document, ``row`` holding all its columns and
    ``spans`` an array of ``(start, rank, end, counted)`` in text order.
    ``rank`` is the place of the span's kind in ``rules``."""
    queries = {r.kind: q for r in rules if (q := mandatory_trigrams(r.pattern))}
    keyed = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    trigrams = sorted({t for q in queries.values() for alternatives in q for a in alternatives for t in a})
    if trigrams:
        postings = build_index(keyed.select("key", "row.text"), trigrams)
        keyed = keyed.join(find_candidates(postings, queries), F.col("key") == F.col("_key"), "left")
    else:
        keyed = keyed.withColumn("kinds", F.lit(None).cast("array<string>"))
    text = F.coalesce("row.text", F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,counted:int>>")
    found = [F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, i)).otherwise(none)
             if rule.kind in queries else F.when(text.rlike(rule.pattern), _spans(text, rule, i)).otherwise(none)
             for i, rule in enumerate(rules)]
    return keyed.select("row", F.sort_array(F.concat(*found)).alias("spans"))


def listed(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.rank), s.start, s.end)), ",")

