"""Small made-up documents for the tests of this folder."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "node long, digest string, keep_id string, row string, score double, tile int")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, very long and non-ASCII texts, near
    copies, and text with line breaks and runs of spaces."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    near = [" ".join(w if i not in (7 + k, 60 + k) else "changed" for i, w in enumerate(base.split())) for k in range(4)]
    far = " ".join(w if i % 6 else "other" for i, w in enumerate(base.split()))
    return [None, "", "  \n ", "one", "one two", "ONE  two", base, base, base.upper(), *near, far, sentence(rng, 20_000), "é 漢字 😀 ß x y",
            base.replace(" ", "  ", 3), *[sentence(rng, n) for n in (4, 5, 6, 40, 41)], None, "one two"]


def documents(spark, texts=None):
    """The texts with ids, and columns whose names the jobs use themselves.  Two
    rows are exact repeats, one has no id, and languages may be null."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", len(t or ""), i, "d", "k", "r", 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
