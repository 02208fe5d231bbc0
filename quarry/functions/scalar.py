"""Scalar Column expressions.

Every function takes and returns `Column`s, so it compiles into Spark's
generated code.  Null in gives null out unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters that split tokens: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def column(name: str) -> Column:
    """A column by its exact name, even one holding spaces, parentheses,
    dots or backticks; the name is never parsed as an expression."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: Column | str) -> Column:
    return column(c) if isinstance(c, str) else c


def day_of_month(c: Column | str) -> Column:
    return F.dayofmonth(_col(c))


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23; a plain date gives 0."""
    return F.hour(_col(c))


def month_of_year(c: Column | str) -> Column:
    return F.month(_col(c))


def calendar_year(c: Column | str) -> Column:
    return F.year(_col(c))


def wall_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp's wall
    time, computed from its fields so the session time zone never enters."""
    t = _col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return (days * 86400 + seconds) * 1_000_000 + F.date_format(t, "SSSSSS").cast("long")


def fixed_decimals(c: Column | str, digits: int) -> Column:
    """Round half-even to `digits` places and group thousands with `,`."""
    return F.format_number(_col(c).cast("double"), digits)


def to_number(c: Column | str, target: str = "double") -> Column:
    """Text to a number; text that is not a number gives null.

    Integer targets go through double, so `12.7` becomes 12 (truncated).
    """
    as_double = _col(c).try_cast("double")
    return as_double if target == "double" else as_double.try_cast(target)


def strict_integer(c: Column | str, target: str = "int") -> Column:
    """Text holding only an optionally signed run of digits (spaces around
    allowed) as an integer of `target` type; anything else, or a value out of
    the type's range, is null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(target))


def whole_part(c: Column | str, target: str = "int") -> Column:
    """Text holding a plain decimal number (optional sign, spaces around
    allowed) as an integer of `target` type, its fraction cut off: `12.5` is
    12.  Anything else, or a value out of the type's range, is null.  The
    digits never pass through a double, so every 64-bit value stays exact."""
    trimmed = F.trim(_col(c))
    sign = F.regexp_extract(trimmed, r"^[+-]?", 0)
    digits = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
                  F.concat(sign, F.lit("0"), digits).try_cast(target))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; a zero divisor gives null instead of an error."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def raise_to(c: Column | str, exponent: float) -> Column:
    return F.pow(_col(c), F.lit(exponent))


def email_domain(c: Column | str) -> Column:
    """Lower-cased text after the first `@`; null when there is no `@` or
    nothing follows it."""
    c = _col(c)
    at = F.instr(c, "@")
    return F.when(at > 0, F.nullif(F.lower(c.substr(at + 1, F.length(c))), F.lit("")))


def contains_ignore_case(c: Column | str, word: str) -> Column:
    """Whether `word` occurs anywhere in the text, case ignored."""
    return F.lower(_col(c)).contains(word.lower())


def _literal_pattern(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def count_ignore_case(c: Column | str, word: str) -> Column:
    """Non-overlapping occurrences of `word` as a substring, case ignored."""
    return F.regexp_count(F.lower(_col(c)), F.lit(_literal_pattern(word.lower()))).cast("int")


def speed_tier(speed: Column | str, flag: Column | str, low: float = 60.0,
               high: float = 80.0, slack: float = 5.0) -> Column:
    """`none` up to `low`, `small` up to `high`, `big` above; both bounds are
    inclusive and rise by `slack` when the flag is 1."""
    s = _col(speed)
    lift = F.when(_col(flag) == 1, F.lit(slack)).otherwise(F.lit(0.0))
    return (F.when(s <= lift + low, "none")
             .when(s <= lift + high, "small")
             .when(s.isNotNull(), "big"))


def fill_template(template: str, *cols: Column | str) -> Column:
    """printf-style template filled by position."""
    return F.format_string(template, *[_col(c) for c in cols])


def json_path(c: Column | str, path: str, target: str = "string") -> Column:
    """Follow a JSON path such as `$.user.tags[0]` through a JSON text;
    null when the path is missing or the text is not JSON."""
    return F.try_variant_get(F.try_parse_json(_col(c)), path, target)


def split_words(c: Column | str) -> Column:
    """Runs of non-whitespace, case kept, no empty entries."""
    return F.regexp_extract_all(_col(c), F.lit(f"[^{WHITESPACE_CLASS[1:-1]}]+"), 0)
