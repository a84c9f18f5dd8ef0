"""Stored token ids and SentencePiece ids against the libraries' own encodings."""

from __future__ import annotations

import glob
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourcast.llm import piece_coding, tables, token_store
from hourcast.session import new_run_dir


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    signs = ["a", "It's", " ", "  ", "\n", " ", "▁", "é", "é", "́", "中", "😀", "ß", "İ", "42", "!?", "'re", "''s", "the", "\t", "…", "x", "<s>"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(1, 40))) for _ in range(600)]
    return [*texts, None, "", " ", "a" * 3000, "word " * 40000, "said <|endoftext|> it's", "<|startoftext|>", texts[0], " " * 50]


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_texts):
    json = open(tables.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    ids = [None, *range(len(odd_texts) - 3, -1, -1), 0]
    docs = spark.createDataFrame(list(zip(ids, odd_texts, odd_texts, strict=True)), "doc_id long, text string, ids string")
    path = new_run_dir(spark, "token-test")
    token_store.write_token_files(docs, path, json, 1)
    own = Tokenizer.from_str(json)
    expected = {}
    for i, text in zip(ids, odd_texts, strict=True):
        expected.setdefault(i, []).append(own.encode(text or "", add_special_tokens=False).ids + [1])
    stored = {}
    for row in token_store.read_token_files(spark, path).collect():
        stored.setdefault(row.doc_id, []).append(row.ids)
    assert {i: sorted(x) for i, x in stored.items()} == {i: sorted(x) for i, x in expected.items()}
    rows = sorted(token_store.document_digests(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    crc = {zlib.crc32(np.array(x, "<u4").tobytes()) for found in expected.values() for x in found}
    assert {r.ids_crc32 for r in rows} == crc


def test_an_empty_table_gives_empty_token_files(spark):
    json = open(tables.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    path = new_run_dir(spark, "token-test")
    token_store.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, json, 1)
    assert token_store.document_digests(spark, path).count() == 0


def test_pieces_equal_those_of_the_library(spark, odd_texts):
    model = open(tables.tokenizer_file("piece_bpe_32k.model"), "rb").read()
    own = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    for row in piece_coding.encode_and_decode(docs, model).collect():
        ids = own.encode(odd_texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == own.decode(ids)
    assert piece_coding.encode_and_decode(docs.where("false"), model).count() == 0


def test_random_pieces_side_by_side():
    encoder = piece_coding.PieceEncoder(open(tables.tokenizer_file("piece_bpe_32k.model"), "rb").read())
    draw, pieces = random.Random(7), [*encoder.text.values()]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 12))) for _ in range(20_000)]
    ids, sizes = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoder.processor.encode(texts)


def test_token_files_hold_indexes_that_filters_reach(spark):
    json = open(tables.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    path = new_run_dir(spark, "token-test")
    token_store.write_token_files(spark.range(5000).selectExpr("id * 3 as doc_id", "concat('tea ', id) as text"), path, json, 1)
    orc, conf = spark._jvm.org.apache.orc.OrcFile, spark._jsc.hadoopConfiguration()
    stripes = 0
    for file in glob.glob(f"{path}/*.orc"):
        reader = orc.createReader(spark._jvm.org.apache.hadoop.fs.Path(file), orc.readerOptions(conf))
        assert reader.getRowIndexStride() == 1000
        rows = reader.rows()
        for stripe in reader.getStripes():
            kinds = {stream.getKind().toString() for stream in rows.readStripeFooter(stripe).getStreamsList() if stream.getColumn() == 1}
            assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= kinds
            stripes += 1
        rows.close()
    assert stripes
    found = token_store.read_token_files(spark, path).where("doc_id = 300")
    assert "EqualTo(doc_id,300)" in found._jdf.queryExecution().toString() and found.count() == 1


def test_tokenizers_of_another_kind_are_refused(monkeypatch):
    with pytest.raises(ValueError, match="joins characters"):
        token_store._Encoder(open(tables.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
    monkeypatch.setattr(piece_coding.PieceEncoder, "_stay_apart", lambda self, left, right: True)
    with pytest.raises(ValueError, match="by rank"):
        piece_coding.PieceEncoder(open(tables.tokenizer_file("piece_bpe_32k.model"), "rb").read())
