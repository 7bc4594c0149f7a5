"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each row of :data:`RULES` bounds one measure of a document: its length, or a
ratio of symbols, capitals, stop words or lines. :func:`measure` computes the counts the
measures need with built-in functions alone, and :func:`judge` turns the table
into a single Boolean column, so a scan, a projection and nothing else runs.

Defined results: a null or empty text has zero words and is rejected; ratios
over zero words or lines are 0; the stop-word rule passes texts in a script that
the list does not cover; repeated rows are judged alike. Columns of the
input are kept apart from those computed here, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.llm.text import words

SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "‣", "·")

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish,
# Danish and Norwegian, Polish, Czech, Romanian, Hungarian, Finnish, Turkish and Indonesian, a line each.
STOP_WORDS = (
    "a", "and", "are", "as", "for", "have", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "avec", "dans", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "sur", "un", "une",
    "con", "de", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
    "che", "da", "della", "di", "gli", "il", "nel", "non", "per", "sono",
    "com", "da", "do", "em", "mais", "na", "não", "os", "uma",
    "een", "het", "met", "niet", "op", "van", "voor", "zijn",
    "att", "av", "det", "en", "för", "inte", "med", "och", "på", "som",
    "af", "at", "er", "ikke", "og", "til",
    "do", "jest", "na", "nie", "się", "że",
    "je", "na", "se", "že",
    "cu", "din", "în", "pe", "și",
    "az", "egy", "és", "hogy", "nem",
    "ei", "ja", "oli", "on", "että",
    "bir", "bu", "da", "ile", "ve", "için",
    "dan", "di", "dengan", "ini", "untuk", "yang",
)

# Texts with more bytes beyond one a character than this share of their characters are in a script
# that the stop words do not cover, such as Cyrillic, Greek, Arabic or Thai.
OTHER_SCRIPT = 0.3


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` lies between the bounds, both included."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeated_word_share", most=0.5),
)

RULES = (
    Rule("mean_word_chars", least=2, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.2),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


MEASURES = {
    "n_words": lambda: F.col("n_words"),
    "repeated_word_share": lambda: _share("n_repeat_words", "n_words"),
    "mean_word_chars": lambda: _share("word_chars", "n_words"),
    "symbols_per_word": lambda: _share("n_symbols", "n_words"),
    "exclamations_per_word": lambda: _share("n_exclamations", "n_words"),
    "stop_word_share": lambda: F.when(F.col("n_extra_bytes") <= OTHER_SCRIPT * F.col("word_chars"), _share("n_stop_words", "n_words")),
    "duplicate_line_share": lambda: _share("n_dup_lines", "n_lines"),
    "bullet_line_share": lambda: _share("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": lambda: _share("n_ellipsis_lines", "n_lines"),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_lines", "n_dup_lines",
          "n_bullet_lines", "n_ellipsis_lines", "n_repeat_words", "n_extra_bytes")


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of the characters occurs; each is one fast byte search."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def measure(docs: DataFrame) -> DataFrame:
    """``(row, <COUNTS>)`` per document, ``row`` holding all its columns.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    occurs twice or more in the text. Windows are hashed to 64 bits and sorted,
    so that equal ones are neighbours; texts without any skip the sort.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("row")).select(
        "row", words(text).alias("w"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"))
    hashed = split.select("*", F.when(F.size("w") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("w") - 3),
        lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)))).otherwise(
            F.array().cast("array<bigint>")).alias("h"))
    ordered = hashed.select("*", F.when(
        F.size(F.array_distinct("h")) < F.size("h"),
        F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("s"))
    repeated = F.filter("s", lambda x, i: F.coalesce(x.h == F.get("s", i - 1).h, F.lit(False))
                        | F.coalesce(x.h == F.get("s", i + 1).h, F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    counts = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": _occurrences(text, SYMBOLS),
        "n_exclamations": _occurrences(text, "!"),
        "n_stop_words": F.size(F.filter("w", lambda w: F.lower(w).isin(*STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(F.filter("lines", lambda x: F.substring(F.ltrim(x), 1, 1).isin(*BULLETS))),
        "n_ellipsis_lines": F.size(F.filter("lines", lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))),
        "n_extra_bytes": F.octet_length(text) - F.length(text),
        "n_repeat_words": F.when(F.col("s").isNotNull(), F.size(covered)).otherwise(0),
    }
    return ordered.select("row", *[counts[c].cast("long").alias(c) for c in COUNTS])


def passes(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one Boolean column over the counts. A measure that is null says
    nothing about the text, which then passes the rule."""
    verdict = F.lit(True)
    for rule in rules:
        value = MEASURES[rule.measure]()
        if rule.least is not None:
            verdict = verdict & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict = verdict & F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """``(row, <COUNTS>, base_failed, kept)`` per document."""
    return measure(docs).select("*", (~passes(base)).alias("base_failed"), passes(base + rules).alias("kept"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    # Spark would move a filter below the projection and work out every count anew at each
    # use; exploding one element or none has the same effect and stays in place.
    once = F.explode(F.when(F.col("kept"), F.array(F.lit(True))))
    return judge(docs, rules).select("row", once.alias("once")).select("row.*")
