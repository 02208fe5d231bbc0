"""Column functions against plain-Python versions on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.scalar import contains_ignore_case, count_ignore_case, email_domain, split_words
from quarry.functions.text import whitespace_tokens, word_char_tokens

ALPHABET = st.sampled_from(list("aAbBwWiInNfFrReE@._-;'\"0123456789 \t\n\x0b\f\rÀéßü£😀"))
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=60)
WS = "[ \t\n\x0b\f\r]"


def java_split_tokens(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(WS, s.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def domain(s: str):
    if "@" not in s:
        return None
    rest = s.split("@", 1)[1].lower()
    return rest or None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=TEXTS)
def test_functions_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t", whitespace_tokens("t").alias("tok"), word_char_tokens("t").alias("wc"), split_words("t").alias("words"),
        email_domain("t").alias("dom"), contains_ignore_case("t", "Free").alias("free"),
        count_ignore_case("t", "win").alias("win")).collect()
    for r in rows:
        s = r.t
        assert r.tok == java_split_tokens(s)
        assert r.wc == re.findall(r"[a-zA-Z0-9_]+", s.lower())
        assert r.words == re.findall(r"[^ \t\n\x0b\f\r]+", s)
        assert r.dom == domain(s)
        assert r.free == ("free" in s.lower())
        assert r.win == s.lower().count("win")


NUMERIC_TEXT = st.one_of(
    st.text(st.sampled_from(list("0123456789+- .\taé")), max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["2147483647", "2147483648", "-2147483648", "-2147483649", " 42 ", "+7", "007", "12.5", "n/a", "",
                     "\t5", "5\t"]))


def strict(s: str, bits: int):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(NUMERIC_TEXT, min_size=1, max_size=60))
def test_strict_integer_matches_plain_python(spark, values):
    from quarry.functions.scalar import strict_integer
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strict_integer("v", "int").alias("i"), strict_integer("v", "bigint").alias("b")).collect()
    for r in rows:
        assert r.i == strict(r.v, 32) and r.b == strict(r.v, 64), r.v
