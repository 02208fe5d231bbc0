import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import license_scan, personal_data, quality, url_filter
from quarry.session import table

from .rows import SCHEMA, documents, odd_texts, sentence


def test_quality_on_held_out_documents(spark, sf_small):
    scored = quality.document_quality(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").filter("quality is not null")
    held = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > max(0.93, held.quality.mean())
    assert scored.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_quality_of_odd_documents(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scores = docs.select(quality.score(spark, model).alias("p")).collect()
    assert len(scores) == len(odd_texts()) and all(0 <= r.p <= 1 for r in scores)
    assert quality.fit(docs, labels.limit(0)).bias == 0.0
    assert spark.createDataFrame([], SCHEMA).select(quality.score(spark, model)).count() == 0


# Made-up personal data.
PRIVATE = ["mail a.b+c@mail.example.com, or x@y", "from 10.0.0.1 not 1.2.3.400 or 1.2.3.4.5", "card 4111 1111 1111 1111 ok, 4111111111111112 not",
           "call +1 (555) 555-1234 now", "a@b.c@d.e 漢@x.yz", "+1 (555) 555-1234 4111111111111111", "@" * 50, "7" * 3000]


def test_pattern_spans_equal_plain_searches():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    def fine(kind, found):
        number = re.sub("[^0-9]", "", found)
        luhn = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(number[::-1])) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(number) <= 19 and luhn, "phone": 10 <= len(number) <= 15}[kind]
    for text in PRIVATE + [t for t in odd_texts() if t and len(t) < 5000]:
        want = {(m.start(), kind, m.end()) for kind, p in plain.items() for m in re.finditer(p, text) if fine(kind, m[0])}
        assert {(s.start, personal_data.KINDS[s.kind], s.end) for s in personal_data.pattern_spans(text)} == want


def test_tagger_learns_and_masks(spark):
    rng = random.Random(2)
    made = [f"{sentence(rng, 9)} {kind} {sentence(rng, 9)}" for _ in range(150) for kind in
            (f"u{rng.randrange(999)}@mail.example.com", f"+1 (555) 555-{rng.randrange(1000, 9999)}", "10.1.2.3")]
    docs = documents(spark, made + PRIVATE + [None, "", "clean text"])
    tagger = personal_data.fit(docs)
    texts = [made[k] for k in range(60)]
    gold = [[(s.kind, s.start, s.end) for s in personal_data.pattern_spans(t) if s.end < personal_data.WINDOW] for t in texts]
    found = [[x[:3] for x in one] for one in tagger.spans([t[:personal_data.WINDOW] for t in texts])]
    assert np.mean([g == f for g, f in zip(gold, found)]) > 0.6
    clean = [r.text for r in personal_data.mask_documents(spark, docs).orderBy("doc_id").collect()]
    assert clean[-3:] == [None, "", "clean text"]
    assert clean[len(made)] == "mail [email], or x@y" and all("@mail" not in t for t in clean[:len(made)])


def test_network_finds_secrets_that_no_name_gives_away(spark):
    """Trained on made-up secrets behind their name, it finds others by their look."""
    rng = random.Random(6)
    def secret():
        return "".join(rng.choice("0123456789abcdef") for _ in range(40))
    named = [f'{sentence(rng, 9)} token = "{secret()}" {sentence(rng, 9)}' for _ in range(250)] + [sentence(rng, 30) for _ in range(250)]
    tagger = personal_data.fit(documents(spark, named))
    hidden = [secret() for _ in range(100)]
    texts = [f'{sentence(rng, 9)} "{h}" {sentence(rng, 9)}' for h in hidden] + [sentence(rng, 40) for _ in range(100)]
    found = [[t[s.start:s.end] for s in spans if s.kind == personal_data.SECRET] for t, spans in zip(texts, personal_data.find(texts, tagger))]
    assert sum(f == [h] for f, h in zip(found, hidden)) >= 90 and sum(map(len, found[100:])) <= 5
    masked = documents(spark, texts[:5]).select(personal_data.masked(spark, tagger)).collect()
    assert sum("[secret]" in r[0] for r in masked) >= 4


def test_personal_data_without_any_hint(spark):
    docs = documents(spark, [None, "", "plain words"])
    assert personal_data.fit(docs) is None
    assert [r.spans for r in personal_data.personal_data(docs, None).collect()] == [[], [], []]


def test_document_personal_data_digests(spark, sf_tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, sf_tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = personal_data.pattern_spans(texts[r.doc_id])
        listed = ",".join(f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in own)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.kind == k for s in own) for k in range(4)]


def test_network_adds_to_the_patterns(spark, sf_small):
    """Every hexadecimal secret of the documents, most of them unseen in training, and nothing else."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    want = {(i, f"secret:{m.start()}:{m.end()}") for i, t in texts.items() for m in re.finditer(r"\b([0-9a-f]{40}|[0-9A-F]{40})\b", t)}
    got = {(r.doc_id, s) for r in personal_data.document_personal_data(spark, sf_small).filter("n_added > 0").collect()
           for s in r.spans.split(",") if s.startswith("secret")}
    assert len(got & want) >= 0.9 * len(want) > 0 and len(got - want) <= 0.1 * len(want)


def test_rules_decide_by_the_longest_match(spark):
    urls = {"http://A.Org/x": ("a.org", "/x", "org/", "allow"), "https://m.example.org/es/1?q#f": ("m.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"), "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
            "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"), "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
            "http://x.org": ("x.org", "", None, None), None: ("", "", None, None), "no scheme": ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("half", F.lit(1))
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        r = got[k]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_trees_judge_urls_without_a_label(spark, data_root):
    """Labels of one half of the pages are hidden; most URLs are fine, so the trees must find the few that are not."""
    hidden = F.pmod(F.xxhash64("page_id", F.lit(3)), F.lit(2)) == 0
    pages = table(spark, f"{data_root}/sf0.1", "pages")
    truth = url_filter.named_like_spam(F.col("host")) == "block"
    label = F.when(~hidden, url_filter.named_like_spam(url_filter.url_parts(F.col("url"))[0]))
    judged = url_filter.judge(pages, rules=(), label=label).filter(hidden).select(truth.alias("bad"), (F.col("verdict") == "block").alias("blocked"))
    n = {(r.bad, r.blocked): r["count"] for r in judged.groupBy("bad", "blocked").count().collect()}
    assert n[True, True] > 20 and n[True, True] >= 0.9 * (n[True, True] + n.get((True, False), 0))
    assert n.get((False, True), 0) <= 0.01 * n[False, False]


def test_hosts_without_a_label_are_left_alone(spark, data_root):
    """Labels of whole hosts are hidden: clean ones among them must not be blocked for being unknown."""
    pages = table(spark, f"{data_root}/sf0.1", "pages")
    host = url_filter.url_parts(F.col("url"))[0]
    for k in (0, 1):
        def hidden(name, k=k):
            return F.pmod(F.xxhash64(F.substring_index(name, ".", -3), F.lit(k)), F.lit(2)) == 0
        judged = url_filter.judge(pages, rules=(), label=F.when(~hidden(host), url_filter.named_like_spam(host)))
        clean = judged.filter(hidden(F.col("host")) & (url_filter.named_like_spam(F.col("host")) == "allow"))
        assert clean.filter("verdict = 'block'").count() <= 0.02 * clean.count()


def test_urls_with_labels_of_one_kind_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None), (2, None)], "page_id long, url string")
    for label, verdict in (("block", "block"), ("allow", "allow"), (None, "allow")):
        assert [r.verdict for r in url_filter.judge(pages, label=F.lit(label).cast("string")).collect()] == [verdict] * 3


def test_licenses_in_changed_surroundings(spark):
    rng = random.Random(8)
    texts, want = [], []
    for name, notice in license_scan.TEMPLATES.items():
        for before in (0, 3, 50):
            texts.append(f"{sentence(rng, before)}\n{notice.upper()} {sentence(rng, 30)}")
            want.append(name)
    found = {r.doc_id: [n.license for n in r.notices] for r in license_scan.find_licenses(documents(spark, texts + odd_texts())).collect()}
    assert all(name in found[k] for k, name in enumerate(want))
    assert all(found[k] == [] for k in range(len(texts), len(texts) + len(odd_texts())))
    assert license_scan.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_notices(text):
    """Templates with at least 80% of their word triples in some stretch of the text twice as long as themselves."""
    def triples(t):
        w = [re.sub(r"^[^a-z0-9\x80-\U0010ffff]+|[^a-z0-9\x80-\U0010ffff]+$", "", x) or x for x in (t or "").lower().split()]
        return list(zip(w, w[1:], w[2:]))
    own, out = triples(text), {}
    for name, notice in license_scan.TEMPLATES.items():
        want = set(triples(notice))
        shares = [len(want & set(own[k:k + 2 * len(want)])) / len(want) for k in range(len(own)) if own[k] in want]
        if shares and max(shares) >= license_scan.CONTAINED:
            out[name] = max(shares)
    return out


def test_licenses_equal_a_plain_search_and_ignore_the_other_texts():
    """Notices with a few changed words, alone and among other texts."""
    rng = random.Random(5)
    texts = []
    for notice in license_scan.TEMPLATES.values():
        w = notice.split()
        for changes in (0, len(w) // 40, len(w) // 12):
            own = list(w)
            for at in rng.sample(range(len(w)), changes):
                own[at] = "other"
            texts.append(f"{sentence(rng, rng.randrange(90))} {' '.join(own)} {sentence(rng, rng.randrange(90))}")
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)
    alone = [scanner(pa.array([t]))[0] for t in texts]
    assert [{scanner.names[t]: share for t, share, _ in one} for one in alone] == [plain_notices(t) for t in texts]
    mixed = [x for t in texts for x in (sentence(rng, rng.randrange(40)), None, t, "")]
    assert scanner(pa.array(mixed))[2::4] == alone and not any(scanner(pa.array(mixed))[1::4])
    exact = f"{sentence(rng, 33)} {license_scan.TEMPLATES['isc-text']}"
    assert [at for t, _, at in scanner(pa.array([exact]))[0] if scanner.names[t] == "isc-text"] == [33]
