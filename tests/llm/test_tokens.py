import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import packing, pieces

from .rows import SCHEMA, documents, odd_texts

SPACED = [" a", "a ", "a   b", "a \n b", "a\t b", "<|endoftext|> x", "don't  we'll 12 3", "x\ny z"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_packed_ids_are_those_of_the_tokenizer(spark, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    reference.encode_special_tokens = True
    texts = odd_texts() + SPACED
    rows = packing.pack_documents(documents(spark, texts), vocabulary, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert all(r.length == 2048 for r in own[1:]) and (len(own) == 1 or len(ids) > 2048)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for one in places.values():
        one.sort()
        assert one[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(one, one[1:])) and sum(n for _, n in one) <= 2048


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(0)
    demand = np.sort(rng.integers(1, 60, (500, 1)), axis=0)[::-1] * np.array([[1.0, 0.0, 0.0]])
    demand[:, 1], demand[:, 2] = 1, demand[:, 0] ** 2
    capacity = np.array([100.0, 4.0, 4000.0])
    bins = packing.best_fit(demand, capacity, np.ones(3), rule)
    for d in range(3):
        assert np.bincount(bins, demand[:, d]).max() <= capacity[d]
    assert bins.max() + 1 <= 1.15 * np.ceil(demand.sum(0) / capacity).max()


def test_best_fit_is_close_to_the_lower_bound():
    size = -np.sort(-np.random.default_rng(1).integers(1, 1500, 4000)).astype(float)[:, None]
    assert packing.best_fit(size, np.array([2048.0]), np.ones(1)).max() + 1 <= 1.01 * np.ceil(size.sum() / 2048)
    with pytest.raises(ValueError):
        packing.best_fit(np.array([[3.0]]), np.array([2.0]), np.ones(1))


def test_pieces_give_back_the_text(spark, model):
    texts = odd_texts() + SPACED
    docs = documents(spark, texts)
    back = {r.doc_id: r.text for r in pieces.piece_texts(pieces.piece_ids(docs, model), model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_are_those_of_the_library(spark, model, sf_small):
    """Every document, odd texts, and every piece's own text."""
    content = open(model, "rb").read()
    codec, known = pieces.PieceCodec(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()] + odd_texts() + SPACED
    texts += [known.id_to_piece(i).replace("\u2581", " ") + x for i in range(300, known.get_piece_size(), 3) for x in ("", "ing")]
    texts += ["hello world", "thtionshwas international straße", "\U0001f600\u4e00\ue000x"]
    for text, ids in zip(texts, codec.encode(pa.array(texts, pa.string()))):
        assert ids.tolist() == known.encode(text or ""), text


def test_empty_tables(spark, vocabulary, model):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, vocabulary).count() == 0 and pieces.piece_ids(none, model).count() == 0


def test_every_limit_binds(spark, vocabulary):
    """One-word documents fill the document limit of a sequence, not its tokens."""
    rows = packing.pack_documents(documents(spark, ["a"] * 200), vocabulary).groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in rows) == [8, 64, 64, 64]
    one = np.array([[1.0, 1.0, 9.0]] * 4)
    assert packing.best_fit(one, np.array([8.0, 8.0, 18.0]), np.ones(3)).max() == 1
