import hashlib
import json
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.packing import byte_ranks

from .rows import SCHEMA, documents, odd_texts

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute_force(texts):
    """Plain loops over both token lists, with the reference libraries."""
    bpe, pieces = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bpe.encode_special_tokens = True
    with open(BPE, encoding="utf-8") as f:
        spelled = {i: t for t, i in byte_ranks(json.dumps(json.load(f))).items()}

    def spans(ids, spell):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(spell(i))))
            at = out[-1][2]
        return out

    def piece(i):
        return bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    rows, links = [], []
    for t in texts:
        a = spans(bpe.encode(" " + t, add_special_tokens=False).ids, spelled.get) if t else []
        b = spans(pieces.encode(t), piece) if t else []
        if t and not (b"".join(spelled[x[0]] for x in a) == b"".join(piece(x[0]) for x in b) == (" " + t).encode()):
            a = b = []
        near = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 3000 else None
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [[",".join(str(x[0]) for x in side if low < x[2] <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if a else ""
        links.append(near)
        rows.append([len(a), len(b), len(cuts), len(near), digest])
    count = Counter(p for near in links for p in near)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(*r[:4], sum(count[p] == best[p[1]] for p in near), sum(count[p] for p in near), r[4]) for r, near in zip(rows, links)]


# Made-up texts: special strings, odd white space, control characters, code, long runs and long texts.
TEXTS = [None, "", " ", "a", "hello world", "x  y\t\tz\n\n ", "<|endoftext|> and <s> </s> <unk>", "é漢字😀 ßx", "▁under", "A B C",
         "é ﬁ ①", "=" * 500, " " * 300, "don't 12345678 it's", "hello world", "zero​width \x01\x02", "ab " * 700]


@pytest.mark.parametrize("frequent", [1_000_000, 50, 1])
def test_figures_equal_brute_force(spark, monkeypatch, frequent):
    """With few frequent pairs most of them take the join."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = TEXTS + [t for t in odd_texts() if len(t or "") < 5000]
    got = alignment.align_vocabularies(documents(spark, texts)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == brute_force(texts)


def test_lanes_do_not_change_the_result(monkeypatch):
    with open(BPE, encoding="utf-8") as f, open(PIECES, "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read())
    data, offsets = alignment.utf8(alignment.pa.array(odd_texts()))
    whole = alignment.align(aligner, data, offsets)
    monkeypatch.setattr(alignment, "LANE", 3)
    for one, other in zip(whole, alignment.align(aligner, data, offsets)):
        assert one[:5] == other[:5] and (one[5] == other[5]).all() and (one[6] == other[6]).all()


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(alignment.align_vocabularies(rows).collect(), key=str)
    assert [(r.doc_id, r.n_links, r.count_sum) for r in got] == [(1, 2, 6), (1, 2, 6), (2, 0, 0), (None, 2, 6)]
    assert alignment.align_vocabularies(spark.createDataFrame([], SCHEMA)).count() == 0
