"""Shuffled shards: every row once, equal counts, and an order without a trace of the old one."""

import os
from collections import Counter
from zlib import crc32

from courtvalue.llm.sharding import document_shards, shuffled_shards, write_shards


def test_all_documents_have_one_place(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = document_shards(spark, sf001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {d: (len(t) + 1, crc32(t)) for d, t in texts.items()}
    counts = Counter(r.shard for r in found)
    assert len(found) == len(texts) and set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(16) for k in range(counts[s])]


def test_order_is_random_and_repeatable(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('word ', int(id % 7)) AS text")
    order = [r.doc_id for r in shuffled_shards(docs, 4, bucket_bytes=20_000).orderBy("shard", "slot").collect()]
    assert order == [r.doc_id for r in shuffled_shards(docs, 4, bucket_bytes=20_000).orderBy("shard", "slot").collect()]
    assert order != [r.doc_id for r in shuffled_shards(docs, 4, seed=1, bucket_bytes=20_000).orderBy("shard", "slot").collect()]
    rising = sum(a < b for a, b in zip(order, order[1:], strict=False))
    assert abs(rising - 10_000) < 300  # standard deviation 41
    neighbours = sum(abs(a - b) <= 10 for a, b in zip(order, order[1:], strict=False))
    assert neighbours < 60  # 20 are expected


def test_files_hold_the_rows_in_order(spark, tmp_path):
    # Made-up rows: null and empty texts, a very long one, repeated rows, a null id and columns with the names of results.
    rows = [(1, None, 5, 1), (2, "", 5, 1), (3, "long " * 300_000, 5, 1), (4, "a", 5, 1), (4, "a", 5, 2), (4, "b", 5, 3), (None, "c", 5, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, bucket int")
    found = write_shards(docs, str(tmp_path / "shards"), shards=3)
    assert sorted(((r.doc_id or 0, r.text or "", r.bucket) for r in found.collect())) == sorted((d or 0, t or "", b) for d, t, _, b in rows)
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1)]
    for folder, _, files in os.walk(tmp_path / "shards"):
        for name in files:
            if name.endswith(".parquet"):
                slots = [r.slot for r in spark.read.parquet(f"{folder}/{name}").collect()]
                assert slots == sorted(slots)


def test_empty_table(spark):
    assert shuffled_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
