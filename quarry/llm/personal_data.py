"""Personal data in text: e-mail addresses, IP addresses, card and phone
numbers, and secrets such as access tokens.

Fixed patterns find the first four kinds (`pattern_spans`).  A secret has no
form of its own: it is a run of letters and digits that no word looks like.  A
character-level bidirectional LSTM with CRF transitions learns that look, and
that of the other kinds, from labelled spans: secrets that stand behind their
name (`token = "..."`), and what the patterns find.  So it also finds secrets
without a name.  The network is trained in numpy on windows of the corpus and
reads overlapping windows; their spans are reconciled over the whole document:
the surest go first, and a span stays only if it overlaps none before it.  A
secret takes in its whole run of characters; other kinds must pass the check of
their kind (digit counts, card checksum, address parts).

Every kind holds a digit or an `@`, so a window without either has only one
valid labelling, none, and the network skips it.

A null or empty text has no spans.  Offsets count code points, ends exclusive.
Repeated rows are treated one by one, and other columns are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.taggers import Tagger, train
from quarry.session import table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
SECRET = len(PATTERN_KINDS)
WINDOW, STRIDE = 96, 48

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does: a later start in the run
# would have matched from the run's start too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
# A secret behind its name, from which the network learns; and what any secret is made of.
NAMED_SECRET = re.compile(r"""(?i)(?:token|secret|password|api_?key)["']?\s*[=:]\s*["']?([0-9a-z/+_-]{16,})""")
SECRET_RUN = re.compile(r"[0-9A-Za-z/+_-]{16,}")


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    by_pattern: bool


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part and DOMAIN, looked up from each `@`, so
    the time does not grow with the square of a long run of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(number: list[int]) -> bool:
    """Card checksum: every second digit from the right counts double."""
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(number))) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    if KINDS[kind] == "email":
        return next(emails(text), None) == (0, len(text))
    if KINDS[kind] == "ip":
        return bool(IP.fullmatch(text)) and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in text.split("."))
    number = digits(text)
    if KINDS[kind] == "card":
        return bool(CARD.fullmatch(text)) and 14 <= len(number) <= 19 and luhn(number)
    return bool(PHONE.fullmatch(text)) and 10 <= len(number) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Valid leftmost non-overlapping matches of each kind's pattern."""
    if not HINT.search(text):
        return []
    found = [Span(a, 0, b, True) for a, b in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [Span(m.start(), kind, m.end(), True) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found)


def labelled_spans(text: str) -> list[Span]:
    """Spans to learn from: those of the patterns, and secrets behind their name."""
    named = [Span(m.start(1), SECRET, m.end(1), False) for m in NAMED_SECRET.finditer(text)]
    return sorted([s for s in pattern_spans(text) if all(s.end <= n.start or n.end <= s.start for n in named)] + named)


def whole_run(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The run of a secret's characters around a span, if it is long enough and
    holds letters and digits."""
    while start and SECRET_RUN.fullmatch(text[start - 1] * 16):
        start -= 1
    found = SECRET_RUN.match(text, start)
    mixed = found and re.search("[0-9]", found[0]) and re.search("[A-Za-z]", found[0])
    return (start, found.end()) if mixed and found.end() >= end else None


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an `@`."""
    starts: dict[int, None] = {}
    for m in HINT.finditer(text):
        last = m.start() // STRIDE
        for k in range(max(0, last - WINDOW // STRIDE + 1), last + 1):
            starts[k * STRIDE] = None
    return list(starts)


def tags(spans: list[Span], start: int) -> np.ndarray:
    """Window labels: 0 outside, 1 + 2 * kind at a span's start, 2 + 2 * kind
    inside it.  A span cut by the window's start has no label."""
    out = np.zeros(WINDOW, np.int8)
    for s in spans:
        if start <= s.start < start + WINDOW:
            out[s.start - start:s.end - start] = 2 + 2 * s.kind
            out[s.start - start] = 1 + 2 * s.kind
    return out


def find(texts: list[str | None], tagger: Tagger | None) -> list[list[Span]]:
    """All spans of each text, in order of start and kind."""
    found = [pattern_spans(t) if t else [] for t in texts]
    if tagger is None:
        return found
    windows = ((k, s) for k, t in enumerate(texts) if t for s in window_starts(t))
    guesses: dict[int, dict[tuple[int, int, int], float]] = {}
    while block := [w for w, _ in zip(windows, range(512))]:
        for (k, s), spans in zip(block, tagger.spans([texts[k][s:s + WINDOW] for k, s in block])):
            for kind, a, b, surety in spans:
                seen = guesses.setdefault(k, {})
                seen[s + a, s + b, kind] = seen.get((s + a, s + b, kind), 0.0) + surety
    for k, seen in guesses.items():
        taken = [(s.start, s.end) for s in found[k]]
        for (a, b, kind), _ in sorted(seen.items(), key=lambda x: (-x[1], x[0])):
            if kind == SECRET:
                a, b = whole_run(texts[k], a, b) or (0, 0)
            elif not is_valid(kind, texts[k][a:b]):
                continue
            if a < b and all(b <= x or y <= a for x, y in taken):
                taken.append((a, b))
                found[k].append(Span(a, kind, b, False))
        found[k].sort()
    return found


def fit(docs: DataFrame, max_windows: int = 2000) -> Tagger | None:
    """Train on at most `max_windows` windows, picked by hash from all windows
    of the corpus that hold a digit or an `@`.  None if there are none."""
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t[s:s + WINDOW], tags(spans, s).tobytes()) for t in batch.column("text").to_pylist() if t
                    if HINT.search(t) for spans in [labelled_spans(t)] for s in window_starts(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["window", "tags"])

    windows = docs.select("text").mapInArrow(labelled, "window string, tags binary")
    picked = windows.orderBy(F.xxhash64("window"), "window", "tags").limit(max_windows).toArrow()
    if not picked.num_rows:
        return None
    return train(picked["window"].to_pylist(), np.stack([np.frombuffer(t, np.int8) for t in picked["tags"].to_pylist()]),
                 WINDOW, 1 + 2 * len(KINDS))


SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """One row per document: doc_id and its spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(batch.column("text").to_pylist(), shared.value)
            rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_pattern": s.by_pattern} for s in one] for one in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(spans, SPANS)


def masked(spark: SparkSession, tagger: Tagger | None, text: str | Column = "text") -> Column:
    """The text with every span replaced by its kind in brackets, `[email]`;
    null stays null."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.arrow_udf(StringType())
    def mask(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        for k, spans in enumerate(find(texts, shared.value)):
            parts, done = [], 0
            for s in spans:
                if s.end > done:
                    parts += [texts[k][done:max(done, s.start)], f"[{KINDS[s.kind]}]" if s.start >= done else ""]
                    done = s.end
            if spans:
                texts[k] = "".join(parts) + texts[k][done:]
        return pa.array(texts, pa.string())

    return mask(text)


def mask_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents with personal data masked; `n_chars` follows the text."""
    clean = docs.withColumn("text", masked(spark, fit(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans found
    by pattern, and the list of all spans."""
    docs = table(spark, data_dir, "documents")
    found = personal_data(docs, fit(docs))
    sure = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in PATTERN_KINDS],
        F.sha2(_listed(sure).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["by_pattern"])).cast("long").alias("n_added"))
