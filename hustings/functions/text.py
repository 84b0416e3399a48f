"""Text expressions: upper-casing, punctuation, hashtags and concern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import col

# The 32 ASCII punctuation characters that the scored loader deletes.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def strip_ascii_punctuation(c: str | Column) -> Column:
    """Delete the 32 ASCII punctuation characters; everything else stays."""
    return F.translate(col(c), ASCII_PUNCTUATION, "")


def upper_hashtags(entities: str | Column = "entities") -> Column:
    """Upper-cased tags of ``entities.hashtags`` in order, repeats kept; [] if none."""
    hashtags = col(entities).getField("hashtags")
    return F.coalesce(F.transform(hashtags, lambda h: F.upper(h.getField("tag"))), empty_strings())


def contains_pattern(upper_text: Column, upper_needle: Column, wildcard: Column) -> Column:
    """Substring test with SQL ``LIKE`` wildcards in the needle.

    ``upper_text LIKE '%' || needle || '%'``: '%' in the needle matches any
    run of characters and '_' any one character.  Needles without wildcards
    take the plain substring test, which needs no pattern compilation per row.
    A null needle matches nothing.
    """
    pattern = F.concat(F.lit("%"), upper_needle, F.lit("%"))
    hit = F.when(wildcard, F.like(upper_text, pattern)).otherwise(F.instr(upper_text, upper_needle) > 0)
    return F.coalesce(hit, F.lit(False))


def has_like_wildcard(c: str | Column) -> Column:
    return col(c).rlike(r"[%_\\]")
