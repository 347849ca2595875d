"""Encoding: ids and decoded text equal the library's, and spans cover the source."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from courtvalue.llm.piece_encoding import Normaliser, PieceCodec, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: odd spaces, the space symbol itself, control characters, accents, wide and composed letters.
TEXTS = [
    "", " ", "   ", "a", " a", "a ", "a  b   c", "x▁y ▁ z", "line one.\nline two.\t end\n", "été ÉTÉ ß",
    "ﬁn １２３ ｶﾞ ① é", "😀 <s> </s> <0x0A>", "the " * 500, "　wide space", "of the in and thth" * 9,
]


def test_matches_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in encode_documents(docs, MODEL).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids, text
        assert got[doc_id].decoded == library.decode(ids), text
        ends = np.frombuffer(got[doc_id].ends, "<u4")
        assert (np.diff(ends.astype(int)) >= 0).all() and ends[-1] == len((text or "").encode())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map(rule):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
    spec = proto.ModelProto()
    spec.ParseFromString(library.serialized_model_proto())
    own = Normaliser(spec.normalizer_spec)
    for text in TEXTS:
        found, source = own(text.encode())
        assert found.decode() == library.normalize(text), text
        assert len(source) == len(found) + 1 and (np.diff(source) >= 0).all()


def test_spans_with_a_character_map():
    spec = proto.ModelProto()
    with open(MODEL, "rb") as f:
        spec.ParseFromString(f.read())
    rules = proto.ModelProto()
    rules.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = True
    model = spec.SerializeToString()
    library = SentencePieceProcessor(model_proto=model)
    for text, (ids, ends, decoded) in zip(TEXTS, PieceCodec(model).encode([t.encode() for t in TEXTS]), strict=True):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert ids.tolist() == want, text
        assert decoded.decode() == library.decode(want), text
        assert ends[-1] <= len(text.encode())
