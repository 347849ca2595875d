"""Language identification: exact gradients, held-out accuracy and odd texts."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from courtvalue.llm.language_id import ByteTagger, document_languages, identify, padded, train


def test_gradients_match_differences():
    model = ByteTagger(["a", "b", "c"], size=4)
    for w in (model.forward, model.backward):
        w.inputs, w.recurrent = w.inputs.astype(np.float64), w.recurrent.astype(np.float64)
    codes, length = padded([b"abcab", b"ba", b"c"])
    label = np.array([0, 1, 2])
    _, slopes = model.gradients(codes, length, label)
    for weight, slope in zip(model.weights(), slopes, strict=True):
        flat = weight.reshape(-1)
        for i in np.argsort(-np.abs(slope.ravel()))[:4]:
            old, step = flat[i], 1e-2
            flat[i] = old + step
            up, _ = model.gradients(codes, length, label)
            flat[i] = old - step
            down, _ = model.gradients(codes, length, label)
            flat[i] = old
            assert abs((up - down) / (2 * step) - slope.ravel()[i]) < 2e-3


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "n_chars")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    tested = [r for r in rows if r.held_out and r.lang and r.n_chars and r.n_chars > 40]
    assert np.mean([r.lang == r.lang_pred for r in tested]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Made-up texts: null, empty, no letters, one very long word, two plain languages.
    rows = [(1, None, "x"), (2, "", None), (3, "12 34 ½ x² !? \n".replace("x", ""), "x"), (4, "aaa bbb " * 50, "x"), (5, "ccc ddd " * 50, "y"), (6, "a" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs)
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "x", "y", "x"]
    nothing = train(docs.where("lang is null"))
    assert nothing is None and {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.where("doc_id < 0"), model).count() == 0


def test_memory_of_a_task():
    # Made-up texts of 2 MB in all, of few different words.
    texts = pa.array([" ".join(f"w{k}" for k in range(i, i + 200)) for i in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    model = ByteTagger([f"language {k}" for k in range(10)])
    rows = SimpleNamespace(mapInArrow=lambda predict, schema: predict)
    predict = identify(SimpleNamespace(select=lambda *names: rows), model)
    tracemalloc.start()
    assert sum(b.num_rows for b in predict(iter([batch]))) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90e6
