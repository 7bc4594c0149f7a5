"""Column expressions for the text rules of the postings table.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the tokenisers understand it: space, tab, newline, carriage
# return, form feed and vertical tab (not the no-break space).
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# Characters that the title tokeniser turns into spaces.
TITLE_PUNCTUATION_CLASS = "[,./\\-)(&–]"

# Markers of the two language rules, with their literal spaces.
ENGLISH_MARKERS = ("have ", " you ")
DUTCH_MARKERS = (" en ", " de ", " van ", " je ")

# The relocation rule: rows mention it case-insensitively; the snippet needs
# the lower- or capital-initial spelling with context on both sides.
RELOCATION_WORD = "relocat"
SNIPPET_SPELLINGS = ("reloc", "Reloc")
SNIPPET_WIDTH = 100


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive plain substring test; NULL input gives NULL."""
    return F.lower(col_of(c)).contains(needle.lower())


def has_all_markers(c: str | Column, markers) -> Column:
    """True when every marker occurs (case-insensitively, spaces literal)."""
    return reduce(lambda a, b: a & b, [contains_ci(c, m) for m in markers])


def is_english(c: str | Column) -> Column:
    return has_all_markers(c, ENGLISH_MARKERS)


def title_words(c: str | Column) -> Column:
    """Array of title tokens: lowercased, punctuation made spaces, whitespace
    runs collapsed, split at each space; leading or trailing spaces give
    empty tokens."""
    lowered = F.lower(col_of(c))
    spaced = F.regexp_replace(lowered, TITLE_PUNCTUATION_CLASS, " ")
    collapsed = F.regexp_replace(spaced, WHITESPACE_CLASS + "+", " ")
    return F.split(collapsed, " ", -1)


def description_words(c: str | Column) -> Column:
    """Array of description tokens: split at every single whitespace
    character, then ',' and '.' deleted; case kept, empty tokens kept."""
    # ',' and '.' are not whitespace, so deleting them before the split gives
    # the same tokens as deleting them from each token, without a lambda.
    return F.split(F.translate(col_of(c), ",.", ""), WHITESPACE_CLASS, -1)


def country_of(location: str | Column) -> Column:
    """The part of a location after its last ', ', outer spaces removed."""
    return F.trim(F.substring_index(col_of(location), ", ", -1))


def link_host(link: str | Column) -> Column:
    """Lower-cased text between '://' and the next '/'; NULL without '://'."""
    link = col_of(link)
    after = F.substring(link, F.instr(link, "://") + 3, F.lit(1 << 30))
    return F.when(F.instr(link, "://") > 0, F.lower(F.substring_index(after, "/", 1)))


def mentions_relocation(c: str | Column) -> Column:
    return contains_ci(c, RELOCATION_WORD)


def relocation_snippet(c: str | Column) -> Column:
    """The relocation context: ``reloc`` or ``Reloc`` with up to 100
    characters on each side."""
    return keyword_snippet(c, SNIPPET_SPELLINGS, SNIPPET_WIDTH)


def keyword_snippet(c: str | Column, spellings=SNIPPET_SPELLINGS,
                    width: int = SNIPPET_WIDTH) -> Column:
    """First match of ``.{1,w}(spelling).{1,w}`` with '.' crossing newlines.

    A leading ``.{1,w}`` makes the regex engine backtrack at every character
    of a long text. The leftmost match starts ``w`` characters before the
    first hit that has a character in front of it, so the regex runs on a
    slice of ``2w + len + 1`` characters from there, which gives the same
    match.
    """
    text = col_of(c)
    hits = [F.locate(s, text, 2) for s in spellings]
    first = F.least(*[F.when(h > 0, h) for h in hits]) if len(hits) > 1 else F.when(hits[0] > 0, hits[0])
    longest = max(len(s) for s in spellings)
    start = F.greatest(first - width, F.lit(1))
    sliced = F.substring(text, start, 2 * width + longest + 1)
    alternation = "|".join(_quote_literal(s) for s in spellings)
    pattern = f"(?s).{{1,{width}}}(?:{alternation}).{{1,{width}}}"
    return F.when(first.isNotNull(), F.regexp_substr(sliced, F.lit(pattern)))


def _quote_literal(s: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in s)
