"""Byte-pair encoding against the tokenizers library, and back again."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricemart.llm import bpe, long_texts

# Made-up texts with odd characters, long words and special tokens spelt out.
TEXTS = [
    "", None, " \n\t ", "The cat's hat; WE'LL see 'S", "a" * 5000, "ab" * 300 + "é" * 200, "x<|startoftext|>World <|endoftext|><|endoftext|>",
    "ΑΣ ΑΣΑ İstanbul ǅ", "é ́x x\x1cy\x00", "\U0001f600\U0001f44d\U0001f3fd 漢字 ١٢٣", "again again", "again again",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_same_tokens_and_texts_as_the_library(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    # Every character between letters and before a digit, so that classes and case are compared too.
    every = [" ".join(f"a{chr(c)}B{chr(c)}1" for c in range(low, low + 4096) if not 0xD800 <= c < 0xE000) for low in range(1, 0x30000, 4096)]
    texts = [*TEXTS, *every]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()}
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for i, found in enumerate(expected):
        assert rows[i].ids == found.ids
        assert rows[i].decoded == library.decode(found.ids, skip_special_tokens=False)


def test_long_text_in_pieces(vocabulary, monkeypatch):
    text = "Some words, and more words.\n" * 3000
    whole = [ids for _, part in bpe.Encoder(vocabulary).encode(pa.array([text, "x", text])) for ids in part.to_pylist()]
    monkeypatch.setattr(long_texts, "PIECE", 100)
    monkeypatch.setattr(bpe, "_TOGETHER", 500)
    monkeypatch.setattr(bpe, "_REMEMBERED", 3)
    assert [ids for _, part in bpe.Encoder(vocabulary).encode(pa.array([text, "x", text])) for ids in part.to_pylist()] == whole


def test_no_rows_and_odd_identifiers(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(empty, vocabulary), vocabulary).count() == 0
    odd = spark.createDataFrame([(None, [5, None, 99_999_999, -3, 6]), (1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.decoded for r in bpe.decode_documents(odd, vocabulary).collect()] == ["& '", "", ""]
