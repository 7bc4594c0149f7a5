"""Row filters over postings: keyword and pattern searches, stop lists,
language markers and review flags.

Every regex filter is an unanchored search; a NULL input drops the row
(``where`` treats NULL as false). All are plain ``where`` clauses, so Catalyst
pushes ``IsNotNull`` into the Parquet scan and fuses them into one codegen
stage with the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.functions import patterns as P
from jobtrawl.functions import text as X


def keyword_search(df: DataFrame, col: str, word: str) -> DataFrame:
    """Rows whose ``col`` contains ``word`` case-insensitively as a plain
    substring ('rust' also finds 'Trust')."""
    return df.where(X.contains_ci(col, word))


def match_any(df: DataFrame, col: str, patterns) -> DataFrame:
    """Rows where any of ``patterns`` is found (Unicode case-insensitive)."""
    return df.where(P.matches_any(col, patterns))


def exclude_stop_patterns(df: DataFrame, col: str, patterns) -> DataFrame:
    """Rows where none of ``patterns`` is found; NULL text is dropped."""
    return df.where(~P.matches_any(col, patterns))


def require_alnum(df: DataFrame, col: str) -> DataFrame:
    """Rows holding at least one ASCII letter or digit (no case folding)."""
    return df.where(P.has_ascii_alnum(col))


def title_gate(df: DataFrame, stop_lists, col: str = "title") -> DataFrame:
    """Rows whose title passes every stop list and holds an ASCII letter or
    digit. ``stop_lists`` is a sequence of pattern lists."""
    return df.where(P.gate_passes(col, stop_lists))


def location_title_filter(df: DataFrame, location: str, stop_words,
                          location_col: str = "location", title_col: str = "title") -> DataFrame:
    """Rows located in ``location`` (case-insensitive substring) whose title
    contains none of ``stop_words`` (case-insensitive substrings)."""
    cond = X.contains_ci(location_col, location)
    for w in stop_words:
        cond = cond & ~X.contains_ci(title_col, w)
    return df.where(cond)


def marker_language_filter(df: DataFrame, col: str, markers, negate: bool = False) -> DataFrame:
    """Rows whose text holds all markers (``negate=False``) or misses at least
    one (``negate=True``); NULL text is dropped either way."""
    cond = X.has_all_markers(col, markers)
    return df.where(F.col(col).isNotNull() & (~cond if negate else cond))


def non_local_language(df: DataFrame, location: str = "netherlands",
                       markers=X.DUTCH_MARKERS) -> DataFrame:
    """``(title, description)`` of rows in ``location`` whose description
    misses at least one local-language marker."""
    located = keyword_search(df, "location", location)
    return marker_language_filter(located, "description", markers, negate=True).select("title", "description")


def not_flagged(flag: str | Column = "manually_filtered_out") -> Column:
    """True unless the review flag is true; NULL means never reviewed."""
    return ~F.coalesce(X.col_of(flag), F.lit(False))


def exclude_flagged(df: DataFrame, flag: str = "manually_filtered_out") -> DataFrame:
    return df.where(not_flagged(flag))
