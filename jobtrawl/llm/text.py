"""Column expressions shared by the corpus operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = "[\\x20\\x09-\\x0D]+"
BLOCK = 128


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    # A text of as many bytes as characters is all ASCII, and lower() is much faster.
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_key(text: Column) -> Column:
    """A 96-bit key that stands for the whole text; null texts equal empty ones."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("hash"), F.crc32(whole.cast("binary")).alias("crc"))


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def totals_before(numbers: Column) -> Column:
    """For each number of an array, the sum of all numbers before it.

    Appending to an array copies it, so sums are made in blocks and the blocks then shifted.
    """
    def sums(part: Column) -> Column:
        return F.aggregate(
            part, F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before")),
            lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["before"], F.array(done["sum"])).alias("before")))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks["before"], sums(blocks["sum"])["before"],
                                    lambda block, start: F.transform(block, lambda n: n + start)))

    return bind(numbers, lambda all_: bind(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
        lambda i: sums(F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)))), joined))
