"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles gives two signature values, the smallest and the
largest, so half as many permutations are computed as values are banded. Documents
that share a band are candidates; every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.segments import mix, slices
from courtvalue.llm.shingles import shingle_sets
from courtvalue.operators.components import connected_components
from courtvalue.session import ensure_checkpoint_dir

#: Values in a band, and the highest probability that a pair just similar enough shares no band.
ROWS, MISSED = 5, 1e-6

#: 64-bit words in a sketch of a set. Each shingle flips one bit, so two sketches differ in at most as
#: many bits as the sets differ in shingles.
SKETCH = 16

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"


def bands_for(percent: int) -> int:
    """Bands over the minima, and as many over the maxima, that miss no more than MISSED of the pairs with this similarity."""
    apart = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log(apart) / 2) if apart else 1


def band_keys(sets: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """Keys [document, band] of documents with at least one shingle."""
    rng = np.random.default_rng(23)
    keys = np.zeros((len(bounds) - 1, 2 * bands), dtype=np.uint64)
    for band in range(bands):
        for row in range(ROWS):
            factor, shift = rng.integers(1, 2**63, 2, dtype=np.uint64)
            permuted = (sets ^ shift) * (factor | np.uint64(1))
            permuted ^= permuted >> np.uint64(32)
            for side, end in enumerate((np.minimum, np.maximum)):
                at = band * 2 + side
                keys[:, at] = mix(keys[:, at] + end.reduceat(permuted, bounds[:-1]) + np.uint64(row + 1))
        keys[:, band * 2 : band * 2 + 2] += np.array([2 * band + 1, 2 * band + 2], dtype=np.uint64)
    return keys


def sketches(sets: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sketches [document, word] of sets of the given sizes, one after the other in ``sets``."""
    found = np.zeros((len(size), SKETCH), dtype=np.uint64)
    bit = mix(sets + np.uint64(11)) % np.uint64(64 * SKETCH)
    at = np.repeat(np.arange(len(size)) * SKETCH, size) + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(found.reshape(-1), at, np.uint64(1) << (bit & np.uint64(63)))
    return found


def signatures(docs: DataFrame, n_bands: int) -> DataFrame:
    """Set size, a key of the whole set, band keys and sketch of every document; no bands without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets, bounds = shingle_sets(part)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(7)), dtype=np.uint64)])
                bands = band_keys(sets, np.append(bounds[full], bounds[-1]), n_bands) if len(full) else np.zeros((0, 1), np.uint64)
                offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, bands.shape[1], 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.last - part.first).cast(pa.int64()),
                        pa.array(size),
                        pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(size) + 1, dtype=np.int32) * SKETCH),
                            pa.array(sketches(sets, size).ravel().view(np.int64)),
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            left, right = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keep = np.zeros(len(left), dtype=bool)
            for part in slices(batch.column(2)):
                sets, bounds = shingle_sets(part)
                for k, row in enumerate(range(part.first, part.last)):
                    if right[row] != hub:  # rows of one hub come together after the join
                        hub = right[row]
                        hub_set = shingle_sets(next(slices(batch.column(3).slice(row, 1))))[0]
                    own = sets[bounds[k] : bounds[k + 1]]
                    at = np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)
                    common = int((hub_set[at] == own).sum())
                    keep[row] = 100 * common >= percent * (len(own) + len(hub_set) - common)
            yield pa.RecordBatch.from_arrays([pa.array(left[keep]), pa.array(right[keep])], ["a", "b"])

    texts = docs.select("doc_id", "text")
    return (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by 100 * intersection >= percent * union of their 5-word shingles.

    ``docs`` has a unique doc_id and text; other columns are ignored. Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (whether that is the document
    itself). Texts that are null or have no word are linked with nothing.

    Documents with equal sets are first merged. In each band the others are compared with the
    smallest document of that band; then those that ended in another component than it are compared
    with the band's members outside their own component, unless the sketches of two sets already show
    too many different shingles. So a large group of copies takes one comparison a document, and no
    pair that shares a band and would join two components is left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs, bands_for(percent)).checkpoint()
    same = ["set_key", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = signed.where("n_shingles > 0").select("doc_id", *same).join(classes, same).select("doc_id", "first").checkpoint()
    firsts = signed.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min(F.struct("doc_id", "n")).alias("hub"), F.count("n").alias("m")).where("m > 1")
    shared = banded.join(hubs.select("band", "hub"), "band").checkpoint()

    near_size = f"100 * least(n, n_b) >= {percent} * greatest(n, n_b)"
    first_pairs = shared.selectExpr("doc_id AS a", "hub.doc_id AS b", "n", "hub.n AS n_b").where(f"a <> b AND {near_size}")
    texts = docs.select("doc_id", "text")
    links = confirmed(first_pairs.select("a", "b").distinct(), texts, percent).checkpoint()

    labels = connected_components(links)
    labelled = shared.join(labels.toDF("doc_id", "label"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    hub_labels = labels.toDF("hub_id", "hub_label")
    labelled = labelled.withColumn("hub_id", F.col("hub.doc_id")).join(hub_labels, "hub_id", "left")
    labelled = labelled.withColumn("hub_label", F.coalesce("hub_label", "hub_id")).select("doc_id", "n", "band", "label", "hub_id", "hub_label").checkpoint()
    apart = labelled.where("label <> hub_label")
    others = labelled.join(apart.select("band").distinct(), "band", "left_semi")

    def sketched(rows: DataFrame, side: str) -> DataFrame:
        words = [F.col("sketch")[i].alias(f"{side}{i}") for i in range(SKETCH)]
        return rows.join(signed.select("doc_id", *words), "doc_id")

    apart = sketched(apart, "x").withColumnsRenamed({"doc_id": "a", "label": "label_a"}).drop("hub_id", "hub_label")
    others = sketched(others, "y").withColumnsRenamed({"doc_id": "b", "n": "n_b", "label": "label_b"})
    different = " + ".join(f"bit_count(x{i} ^ y{i})" for i in range(SKETCH))
    more = apart.join(others, "band").where(
        f"label_a <> label_b AND b <> hub_id AND (label_b = hub_label OR a > b) AND {near_size}"
        f" AND {100 + percent} * ({different}) <= {100 - percent} * (n + n_b)"
    )
    links = links.union(confirmed(more.select("a", "b").distinct(), texts, percent))

    groups = connected_components(links).toDF("first", "component_id")
    found = members.join(groups, "first", "left").select("doc_id", F.coalesce("component_id", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
