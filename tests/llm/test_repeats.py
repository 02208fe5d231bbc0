import random
from collections import Counter

import pytest

from quarry.llm import repeats

from .rows import SCHEMA, documents, odd_texts, sentence


def brute_force(texts, length):
    """Counts every window of every text."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if count[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(r) + 1) if (i and gone[i - 1]) != (i < len(r) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up_texts():
    """Passages just below and above the limit, shared with and without
    surroundings, within a text, overlapping themselves, and cut through
    characters."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    out = [passage[:40], passage[:39] + "!", "x" + passage[:39], "ab" * 60, "=" * 90, "= " * 30, "é" * 70, "漢字" * 20]
    for k in range(40):
        at, n = rng.randrange(100), rng.randrange(30, 120)
        out.append(sentence(rng, rng.randrange(8)) + passage[at:at + n] + sentence(rng, rng.randrange(8)))
    return out + [out[-1], sentence(rng, 50) + passage + sentence(rng, 20) + passage[5:]]


@pytest.mark.parametrize("length, gram, crowd", [(40, 12, 10_000), (40, 40, 10_000), (40, 12, 3), (41, 7, 0)])
def test_spans_equal_brute_force(spark, length, gram, crowd):
    """With a small `crowd` most windows are counted one by one."""
    texts = made_up_texts() + [t for t in odd_texts() if len(t or "") < 5000]
    got = {r.doc_id: ([(s.start, s.end) for s in r.spans], bytes(r.kept))
           for r in repeats.remove_repeats(documents(spark, texts), length, gram, crowd).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_production_length_equals_brute_force(spark):
    rng = random.Random(5)
    passage = sentence(rng, 90)
    texts = [sentence(rng, 50) + passage[k:k + 398 + k] + sentence(rng, 30) for k in range(8)] + ["-" * 900, None, sentence(rng, 15_000)]
    got = {r.doc_id: ([(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, repeats.LENGTH)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "".join(chr(97 + i % 23) + chr(97 + i % 19) for i in range(250))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text + text[:10]), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_kept, len(r.spans)) for r in repeats.remove_repeats(rows).collect()), key=str)
    assert got == [(1, 0, 1), (1, 0, 1), (2, 10, 1), (None, 0, 0), (None, 0, 1)]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stack_scan_visits_every_interval():
    """Suffixes a, ab, abc, abd, b with common prefixes 1, 2, 2, 0."""
    assert sorted(repeats.intervals([1, 2, 2, 0])) == [(0, 0, 4), (1, 0, 3), (2, 1, 3)]
