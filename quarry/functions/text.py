"""Tokenisers as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.scalar import WHITESPACE_CLASS, _col


def whitespace_tokens(c: "Column | str") -> Column:
    """Lower-case, then split at each single whitespace character.

    Empty tokens before or between separators stay; trailing ones are
    dropped, the way Java's `String.split` does (and so MLlib's Tokenizer).
    """
    low = F.lower(_col(c))
    stripped = F.regexp_replace(low, WHITESPACE_CLASS + "+\\z", "")
    return (F.when(low == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, WHITESPACE_CLASS)))


def word_char_tokens(c: "Column | str") -> Column:
    """Lower-case, then keep runs of ASCII letters, digits and `_`."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-zA-Z0-9_]+"), 0)


def unicode_word_tokens(c: "Column | str") -> Column:
    """Lower-case, then keep maximal runs of Unicode letters, digits and `_`."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[\\p{L}\\p{Nd}_]+"), 0)
