"""Importance resampling: checksums of spans, and every result against a plain computation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from courtvalue.llm.importance import BLOCK, benchmark_resample, drawn_documents, resample, span_checksums

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, target, longest=1, percent=10, least=20, buckets=10_000):
    """(doc_id, n_features, weight, score, rank) of texts by doc_id, computed one by one."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    def found(text):
        own = words(text)
        return [crc32(" ".join(own[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(own) - n + 1)]

    source, aim = (Counter(b for text in texts for b in found(text)) for texts in (docs.values(), target))
    s, t = sum(source.values()), sum(aim.values())
    rows = {}
    for d, text in docs.items():
        own = found(text)
        gain = [math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in own]
        weight = sum(gain) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((d for d in docs if len(words(docs[d])) >= least), key=lambda d: (-rows[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(able[: len(able) * percent // 100])}
    return sorted((d, *row, ranks.get(d)) for d, row in rows.items())


def test_span_checksums():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    size = np.array([1, 2, 3, 4, 5, BLOCK - 1, BLOCK, BLOCK + 1, BLOCK + 3, 2 * BLOCK, 2 * BLOCK + 1, 1000, 3000])
    start = rng.integers(0, 2000, len(size))
    assert span_checksums(data, start, start + size).tolist() == [crc32(data[a : a + n].tobytes()) for a, n in zip(start, size, strict=True)]


def test_documents_against_plain_computation(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = [tuple(r) for r in benchmark_resample(spark, sf001).collect()]
    assert sorted(found) == plain({r.doc_id: r.text for r in docs}, [r.text for r in target])


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_texts(spark, longest):
    # Made-up texts: null, empty, without words, equal ones, a word of many blocks and a very long text.
    texts = [None, "", " -- ", "a b c", "A b, C", "x" * 1000 + " é1", "one two three " * 50_000, *["b a c"] * 8]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, score int, _rank int")
    target = ["a b", None, "a b c"]
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 50, 3, longest)
    rows = sorted(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == plain(dict(enumerate(texts)), target, longest, 50, 3)
    assert drawn_documents(docs, found).count() == 5 and drawn_documents(docs, found).columns == docs.columns


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b")] * 4 + [(None, "a b")], "doc_id long, text string")
    rows = resample(docs, docs, 50, 2).collect()
    assert len(rows) == 5 and sorted(r.rank for r in rows if r.rank) == [1, 2]
    assert [r.score for r in rows if r.doc_id is None] == [None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert resample(some, none, 100, 1).first()["rank"] == 1
