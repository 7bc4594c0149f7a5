"""Stop-list regular expressions as Spark column predicates.

Stop patterns are matched unanchored and case-insensitively with Unicode
case folding, with ``\\b`` and ``\\B`` on Unicode word characters. Java's
``(?iU)`` flags (UNICODE_CHARACTER_CLASS, which implies UNICODE_CASE) give
exactly that; plain ``(?i)`` would fold ASCII only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.functions.text import col_of

UNICODE_CI = "(?iU)"

# A title must hold one of these, with no case folding (so that dotless i or
# the Kelvin sign never count as ASCII letters).
ASCII_ALNUM = "[a-zA-Z0-9]"

# Role patterns of the unwanted-role report, in their order.
ROLE_QUERY_PATTERNS = (
    "traineeship", "internship", "intern", "junior", "trainee",
    "docent", "c\\+\\+", "java", "devops", "developer",
)

# Local title stop words of the Netherlands title filter, in their order.
LOCAL_TITLE_STOP_WORDS = (
    "werken", "werking", "werkvoorbereider", "beheerder", "adviseur", "inspecteur",
)

# Lists that make up the title gate, in the order they are checked.
GATE_LISTS = ("language", "role")


def alternation(patterns) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


def matches_any(c: str | Column, patterns, flags: str = UNICODE_CI) -> Column:
    """True when any pattern is found in the text; NULL text gives NULL."""
    patterns = list(patterns)
    if not patterns:
        return F.when(col_of(c).isNotNull(), F.lit(False))
    return col_of(c).rlike(flags + alternation(patterns))


def has_ascii_alnum(c: str | Column) -> Column:
    return col_of(c).rlike(ASCII_ALNUM)


def gate_passes(c: str | Column, stop_lists) -> Column:
    """The title gate: no stop pattern of any list matches and the text holds
    an ASCII letter or digit. ``stop_lists`` is a sequence of pattern lists."""
    checks = [~matches_any(c, pats) for pats in stop_lists if list(pats)]
    checks.append(has_ascii_alnum(c))
    return reduce(lambda a, b: a & b, checks)


def load_stop_lists(stop_patterns: DataFrame, lists=GATE_LISTS) -> dict[str, list[tuple[int, str]]]:
    """Collect the named stop lists as ``{list_name: [(pattern_id, pattern), ...]}``
    in ``pos`` order. The table is fixed configuration of a few
    dozen rows, which become literals of the plan."""
    rows = (stop_patterns.where(F.col("list_name").isin(list(lists)))
            .select("list_name", "pos", "pattern_id", "pattern")
            .collect())
    out: dict[str, list[tuple[int, str]]] = {name: [] for name in lists}
    for r in sorted(rows, key=lambda r: (list(lists).index(r["list_name"]), r["pos"], r["pattern_id"])):
        out[r["list_name"]].append((r["pattern_id"], r["pattern"]))
    return out


def gate_from_table(c: str | Column, stop_patterns: DataFrame, lists=GATE_LISTS) -> Column:
    loaded = load_stop_lists(stop_patterns, lists)
    return gate_passes(c, [[p for _, p in loaded[name]] for name in lists])


def first_matching(c: str | Column, ordered: list[tuple[str, int, str]]) -> Column:
    """Struct ``(list_name, pattern_id)`` of the first pattern that matches,
    NULL when none does. ``ordered`` is ``[(list_name, pattern_id, pattern)]``."""
    expr = None
    for list_name, pattern_id, pattern in ordered:
        hit = F.struct(F.lit(list_name).alias("list_name"), F.lit(pattern_id).cast("bigint").alias("pattern_id"))
        cond = col_of(c).rlike(UNICODE_CI + pattern)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr if expr is not None else F.lit(None)
