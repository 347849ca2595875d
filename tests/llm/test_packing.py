"""Packing: exact coverage, no padding, and ids equal to the tokenizer's own."""

import os

import numpy as np
import pytest

from courtvalue.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [2]


def test_pieces_cover_every_document_once(spark):
    # Made-up texts: null, empty, white space only, accents, odd spaces, long and repeated ones.
    texts = [None, "", "  \n\t ", "It's ÉTÉ, été x y 42!", "a" * 300, "word " * 3000, "word " * 3000]
    texts += [f"the cat {i} sat, on the mat " * (i * 7 % 90) for i in range(150)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start int")
    rows = pack_documents(docs.repartition(3), TOKENIZER, window=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(range(len(texts)))
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == _ids(texts[doc_id])
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        size = sum(r.length for r in pieces)
        assert size == 256 or size < 256 and size & (size - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("word", ["<|endoftext|>", "don't", "1234"])
def test_special_strings_match_the_tokenizer(spark, word):
    docs = spark.createDataFrame([(1, f"a {word} b{word}")], "doc_id long, text string")
    rows = sorted(pack_documents(docs, TOKENIZER).collect(), key=lambda r: r.start)
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == _ids(f"a {word} b{word}")
