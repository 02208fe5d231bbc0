import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, graph, jaccard_join

from .rows import SCHEMA, documents, odd_texts


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def brute_components(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    def root(x):
        return x if parent[x] == x else root(parent[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_near_copies_equal_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark)).collect()}
    assert got == brute_components(texts)


def test_a_family_that_links_only_in_part_equals_brute_force(spark):
    """Made-up variants of one text, many pairs just below and above the limit."""
    import random
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(60):
        own = list(base)
        for at in rng.sample(range(150), rng.randrange(1, 7)):
            own[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert got == brute_components(texts)


def test_keep_one_of_each_group(spark):
    docs = documents(spark)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_components(odd_texts()).items() if c == i}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {r.node: r.component for r in graph.components(links).collect()} == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_exact_copies_equal_a_dictionary(spark):
    texts = odd_texts()
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_dedup.mark_copies(documents(spark)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(norm):
        same = [k for k, x in enumerate(norm) if x == t]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), i == same[0])
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({norm.index(t) for t in norm})


def test_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "d")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.mark_copies(rows).collect())
    assert got == [("1", "1", 3, True), ("1", "1", 3, True), ("2", "2", 1, True), ("2", "2", 1, True),
                   ("None", "1", 3, False), ("None", "None", 1, False)]
    assert sorted(r.text for r in exact_dedup.drop_copies(rows).collect()) == ["a", "b", "c", "d"]


def test_trie_splits_edges_and_hands_on_settled_subtrees():
    trie = exact_dedup.RadixTrie()
    texts = sorted([b"", b"a", b"ab", b"abcd", b"abce", b"b", b"ba"])
    for k, t in enumerate(texts):
        trie.insert(t, k, 1, t.decode())
    trie.insert(b"ba", 0, 2, "ba")
    early = {n.digest for n in trie.settled()}
    rest = {n.digest: (n.owner, n.rows) for n in trie.terminals()}
    assert early | set(rest) == {t.decode() for t in texts} and not early & set(rest) and rest["ba"] == (0, 3)


def test_small_tries_hand_on_every_text_once(spark, monkeypatch):
    """A partition's trie holds many texts, branches, and outgrows its budget."""
    texts = sorted(f"{a}{b}{'x' * k}".encode() for a in "abc" for b in ("", "b", "bc", "bd") for k in range(0, 40, 3))
    batch = exact_dedup.pa.RecordBatch.from_pydict({"content": texts + texts[-1:], "owner": [*range(len(texts)), 0], "rows": [1] * len(texts) + [5],
                                                    "digest": [t.decode() for t in texts + texts[-1:]]})
    want = {t.decode(): (k, 1) for k, t in enumerate(texts)} | {texts[-1].decode(): (0, 6)}
    for budget in (0, 50, 10**6):
        monkeypatch.setattr(exact_dedup, "BUDGET", budget)
        got = [r for b in exact_dedup._owned(iter([batch])) for r in b.to_pylist()]
        assert len(got) == len(want) and {r["digest"]: (r["keep_id"], r["group_size"]) for r in got} == want
    trie = exact_dedup.RadixTrie()
    for t in texts:
        trie.insert(t, 1, 1, "")
    assert trie.size < sum(map(len, texts)) / 5


@pytest.mark.parametrize("job", [exact_dedup.mark_copies, exact_dedup.drop_copies, jaccard_join.similar_documents,
                                 jaccard_join.keep_one_of_each])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_may_all_be_null(spark):
    docs = documents(spark, [None, None]).withColumn("text", F.lit(None).cast("string"))
    assert [r.component_id for r in jaccard_join.similar_documents(docs).orderBy("doc_id").collect()] == [0, 1]
