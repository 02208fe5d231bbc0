import re
from collections import Counter
from itertools import permutations

from quarry.llm import filter_audit

from .rows import SCHEMA

LABELS = "doc_id long, quality int, toxic int"


def texts():
    """Made-up texts that fail each filter alone, some together, and none."""
    plain = " ".join(f"w{i}" for i in range(210))
    return [None, "", " \n ", "Few words", "few WORDS # here", plain, plain, plain + " 5%", "same " * 250, "SAME " * 250, "SAME| " * 250,
            plain.upper(), " ".join(["é漢"] * 3), plain, "few words", "Few words", " ".join(f"w{i}" for i in range(30_000))]


def brute_force(rows, labels):
    fails = []
    for doc_id, text, _ in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (x or "") == t for i, x, _ in rows)
        fails.append({f for f, bad in zip("ABCDE", (len(w) < 200, 100 * len(set(w)) < 50 * len(w),
                                                    100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                                                    re.search(r"[#$%&*|]", t) is not None, earlier)) if bad})
    out, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                got = Counter()
                for (doc_id, _, lang), bad in zip(rows, fails):
                    if (lang or "") == part:
                        gone, here = bool(bad & set(order[:step - 1])), f in bad
                        quality, toxic = labels.get(doc_id, (0, 0))
                        got.update(kept=not gone and not here, removed=here and not gone, redundant=here and gone,
                                   unique_fails=bad == {f}, good_lost=here and not gone and quality == 1,
                                   toxic_lost=here and not gone and toxic == 1)
                out[part, order, step] = tuple(got[m] for m in filter_audit.MEASURES)
                shapley[part, f] += got["removed"]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_brute_force(spark):
    langs = ["en", None, "de", ""]
    rows = [(100 - i, t, langs[i % 4]) for i, t in enumerate(texts())]
    rows += [rows[6], (rows[6][0], rows[6][1], "fr"), (None, rows[6][1], "en"), (None, "w", None)]
    labels = {100: (1, 0), 95: (1, 1), 94: (0, 1), 88: (1, 0), 3: (1, 1)}
    docs = spark.createDataFrame([(i, t, lang, "s", 0, 1, "d", "k", "r", 0.1, 2) for i, t, lang in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (95, 1, 1), (2, None, None)], LABELS)
    got = filter_audit.audit(docs, marks).collect()
    assert len(got) == 600 * 4
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == brute_force(rows, labels)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "a", None, None, 1, 1, "", "", "", 0.0, 1)], SCHEMA)
    assert filter_audit.audit(one, labels).count() == 600
