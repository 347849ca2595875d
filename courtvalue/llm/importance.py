"""Draw documents whose words are distributed like those of a target collection.

Features are runs of words, hashed into buckets by CRC-32. A checksum is linear in the message: each
byte adds a value that only depends on the byte and its distance from the end. So the checksums of all
features of a text column are one table look-up per byte and one exclusive-or per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.llm.segments import PUNCTUATION, Slice, gather, slices
from courtvalue.operators.ranking import value_positions
from courtvalue.session import ensure_checkpoint_dir

#: Bytes of a span that are looked up at once; longer spans are folded in blocks of so many bytes.
BLOCK = 64

#: Buckets of features.
BUCKETS = 10_000

LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Checksums of 0 to BLOCK zero bytes, and what each byte adds at each distance from the end.
ZEROS = np.array([crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)
ADDED = np.array([[crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], dtype=np.uint32) ^ ZEROS[1:, None]


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every span [start, end) of ``data``; no span may be empty."""
    if not len(start):
        return np.zeros(0, dtype=np.uint32)
    blocks = (end - start + BLOCK - 1) // BLOCK
    last = np.cumsum(blocks) - 1
    # Blocks are cut from the end of a span, so only its first one is shorter.
    tail = np.repeat(end, blocks) - BLOCK * (np.repeat(last, blocks) - np.arange(last[-1] + 1))
    head = np.maximum(tail - BLOCK, np.repeat(start, blocks))
    size = tail - head
    after = np.cumsum(size)
    distance = np.repeat(after, size) - 1 - np.arange(after[-1])
    added = np.bitwise_xor.reduceat(ADDED[distance, gather(data, head, size)], after - size)
    at = last - blocks + 1
    found = ZEROS[size[at]] ^ added[at]
    longer = np.flatnonzero(blocks > 1)
    for step in range(1, int(blocks.max())):
        longer = longer[blocks[longer] > step]
        # The checksum so far acts on the next block like four more bytes at its beginning.
        before = ~found[longer]
        for k in range(4):
            before_k = (before >> np.uint32(8 * k)) & np.uint32(255)
            added[at[longer] + step] ^= ADDED[BLOCK - 1 - k, before_k]
        found[longer] = ~added[at[longer] + step]
    return found


def features(part: Slice, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and document of every run of 1 to ``longest`` words, and how many words each document has."""
    start, end, first = part.words(PUNCTUATION)
    size, n_words = end - start, np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    # All words with single spaces between them: a run of words is one span.
    place = np.cumsum(size + 1) - size - 1
    joined = np.full(int((size + 1).sum()), 0x20, dtype=np.uint8)
    joined[np.repeat(place - (np.cumsum(size) - size), size) + np.arange(size.sum())] = LOWER[gather(part.data, start, size)]
    found, owners = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for more in range(min(longest, len(start))):
        n = len(start) - more
        whole = np.flatnonzero(owner[:n] == owner[more:])
        sums = span_checksums(joined, place[whole], place[whole + more] + size[whole + more])
        found.append((sums % np.uint32(buckets)).astype(np.int64))
        owners.append(owner[whole])
    return np.concatenate(found), np.concatenate(owners), n_words


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all whole texts in each bucket, summed within tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(features(part, longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.collect():
        result[bucket] = n
    return result


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, each count plus one."""
    to, of = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(1000 * math.log((t + 1.0) * of / ((s + 1.0) * to))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def weighted(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """Word and feature counts of every text, and the mean gain of its features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found, owner, n_words = features(part, longest, len(gain))
                order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
                total = np.concatenate([[0], np.cumsum(gain[found[order]])])
                n = np.bincount(owner, minlength=len(n_words))
                sums = np.diff(total[np.concatenate([[0], np.cumsum(n)])])
                ids = batch.column(0).slice(part.first, part.last - part.first).cast(pa.int64())
                columns = [ids, pa.array(n_words), pa.array(n), pa.array(sums // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, with chances that follow their importance weights.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Returns every row's doc_id,
    n_words, n_features, weight, score and rank. A score is the weight plus Gumbel noise that the seed and the
    doc_id decide, so the highest scores are a weighted draw. Rank counts the drawn rows from 1, highest score
    first, ties to smaller doc_ids; it is null for others. Texts of fewer than ``least_words`` words and rows
    without doc_id are never drawn, and the latter have no score. Null texts have no features and weight 0. Rows
    that repeat a doc_id count one by one. An empty table gives no rows; an empty target favours rare features.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    noise = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = weighted(docs, gain, longest).withColumn("score", score).checkpoint()

    # Scores are few distinct integers: counted first, they tell which rows can be drawn at all.
    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    drawn = able.count() * percent // 100
    positions = value_positions(able, [], "score", F.floor(F.col("score") / 1000)).where(F.col("_rank") <= drawn)
    ties = Window.partitionBy("score").orderBy("doc_id")
    near = able.join(positions.select("score", "_rank"), "score").withColumn("rank", F.col("_rank") + F.row_number().over(ties) - 1)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    near = near.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    lowest = positions.agg(F.min("score")).first()[0]
    others = F.lit(True) if lowest is None else ~F.coalesce((F.col("n_words") >= least_words) & (F.col("score") >= lowest), F.lit(False))
    return near.union(scored.where(others).select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """The drawn documents with all their columns."""
    return docs.join(resampled.where("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi")


def benchmark_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents table, drawn by likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
