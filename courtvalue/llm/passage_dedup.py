"""Passages that repeat across documents, found by chaining shared word runs.

Selected runs of words (seeds) of a document are matched with the first document that
has them. Matches in the same order on both sides are chained with gap costs, the best
predecessor coming from a Fenwick tree. Chains are then aligned word by word, so a
passage is found whole also where some of its words were changed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.segments import LOWER_VALUES, mix, slices, span_hashes
from courtvalue.llm.shingles import shingle_hashes
from courtvalue.session import new_run_dir, stored

#: A seed is SEED words at these places of a run. The places between them may differ, so a common seed is
#: also left where every fifth word was changed.
PLACES = (0, 1, 3, 5, 6)
SEED, SPAN = len(PLACES), PLACES[-1] + 1

#: One run in EVERY is taken, those with the smallest hashes, and the smallest of any WINDOW neighbouring runs.
#: So any 22 words that two documents share hold a common seed.
EVERY, WINDOW = 3, 16

#: Seeds of a pair count together if their distances in the two texts differ by no more words.
SHIFT = 8

#: Cost of each word between two seeds of a chain; a seed is worth SEED.
GAP = 0.05

#: Shortest passage in words, and the share of its words that must be the same.
LEAST, ALIKE = 50, 0.8

#: How far an alignment may fall below its best before it ends; a match is worth 1, another word costs 2.
DROP = 8

#: So many documents' spans are sent to all tasks; more are joined.
FEW = 100_000

PASSAGE_SCHEMA = (
    "doc_id long, start_word long, end_word long, start_byte long, end_byte long, "
    "source_id long, source_start_word long, source_end_word long, matched long"
)


def seeds(docs: DataFrame) -> DataFrame:
    """Seeds (seed, doc_id, word) of all whole texts."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch.column(1)):
                start, end, first = part.words()
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                n = max(0, len(start) - SPAN + 1)
                words, found = span_hashes(part.data, start, end, LOWER_VALUES), np.zeros(n, dtype=np.uint64)
                for k, place in enumerate(PLACES):
                    found = mix(found + np.uint64(k + 1)) + words[place : place + n]
                found = mix(found)
                inside = owner[:n] == owner[SPAN - 1 :][:n]
                limit, none = np.uint64(2**64 // EVERY), np.uint64(2**64 - 1)
                low, step = np.where(inside, found, none), 1
                while step < WINDOW and len(low) > step:
                    low = np.minimum(low[:-step], low[step:])
                    step *= 2
                taken = found < limit
                for at in np.flatnonzero((low >= limit) & (low < none)).tolist():
                    taken[at : at + WINDOW] |= found[at : at + WINDOW] == low[at]
                at = np.flatnonzero(taken & inside)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[at].view(np.int64)), pa.array(ids[part.first + owner[at]]), pa.array(at - first[owner[at]])],
                    ["seed", "doc_id", "word"],
                )

    return docs.select("doc_id", "text").mapInArrow(pick, "seed long, doc_id long, word long")


def chains(x: list[int], y: list[int]) -> list[list[int]]:
    """Chains of seeds that follow each other on both sides, best first; each seed is in one.

    A chain's score is SEED for each seed less GAP for each word between them on either side. That cost is
    a difference of sums, so the best predecessor is a prefix maximum over ``y``.
    """
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    steps = [(x[j] - x[i], y[j] - y[i]) for i, j in itertools.pairwise(order)]
    if all(dx > 0 and dy > 0 and GAP * (dx + dy) < SEED for dx, dy in steps):
        return [order]  # each seed gains more than the words before it cost
    rank = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i in order:
        at, best = rank[y[i]] - 1, (-1e18, -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP * (x[i] + y[i])
        score[i] = SEED + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
        at, entry = rank[y[i]], (score[i] + GAP * (x[i] + y[i]), i)
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    free, found = [True] * len(x), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def extended(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words of two runs belong together from their beginning, and how many of them are equal."""
    n, size = min(len(a), len(b)), 64
    while True:
        size = min(n, 4 * size)
        same = a[:size] == b[:size]
        value = np.cumsum(np.where(same, 1, -2))
        over = np.flatnonzero(np.maximum(np.maximum.accumulate(value), 0) - value > DROP) if n else value
        if len(over) or size == n:
            break
    value = value[: over[0]] if len(over) else value
    if not len(value) or value.max() <= 0:
        return 0, 0
    length = int(value.argmax()) + 1
    return length, int(same[:length].sum())


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words matched by the best alignment of two short runs."""
    if len(a) == len(b) and (same := int((a == b).sum())) >= len(a) - 1:
        return same
    best = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (b == word)))
    return int(best[-1])


@dataclass
class Stretch:
    """Seeds [first, last] of a chain, and what was found there: passages, and how many of the seeds they hold."""

    first: int
    last: int
    passages: list[tuple[int, int, int, int, int]]
    held: int


def chain_passages(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Passages along one chain of seeds, which may lead through words that the texts don't share.

    Neighbouring stretches are joined, those with the fewest differing words between them first. Two
    stretches are one passage if that is alike enough and either little differs between them or it
    holds seeds that their own passages leave out.
    """
    equal = np.zeros(len(x) - 1, dtype=np.int64)
    if len(equal):
        other = np.minimum(np.arange(x[0], x[-1]) + np.repeat(y[:-1] - x[:-1], np.diff(x)), len(b) - 1)
        equal = np.add.reduceat((a[x[0] : x[-1]] == b[other]).astype(np.int64), x[:-1] - x[0])
        for k in np.flatnonzero((np.diff(x) != np.diff(y)) | (equal < np.diff(x) - 1)).tolist():
            equal[k] = common_words(a[x[k] : x[k + 1]], b[y[k] : y[k + 1]])
    differ = np.maximum(np.diff(x), np.diff(y)) - equal
    total = np.concatenate([[0], np.cumsum(equal)])
    before: dict[int, tuple[int, int]] = {}
    behind: dict[int, tuple[int, int]] = {}

    def whole(first: int, last: int) -> list[tuple[int, int, int, int, int]]:
        if first not in before:
            before[first] = extended(a[: x[first]][::-1], b[: y[first]][::-1])
        if last not in behind:
            behind[last] = extended(a[x[last] :], b[y[last] :])
        (ahead, same), (after, more) = before[first], behind[last]
        start, end, source, source_end = x[first] - ahead, x[last] + after, y[first] - ahead, y[last] + after
        matched = total[last] - total[first] + same + more
        alike = end - start >= LEAST and matched >= ALIKE * max(end - start, source_end - source)
        return [(int(start), int(end), int(source), int(source_end), int(matched))] if alike else []

    cuts = np.flatnonzero(differ)
    edges = [0, *(cuts + 1).tolist(), len(x)]
    starts, ends = {}, {}
    for first, after in itertools.pairwise(edges):
        passages = whole(first, after - 1)
        starts[first] = ends[after - 1] = Stretch(first, after - 1, passages, len(passages) * (after - first))
    for cut in cuts[np.argsort(differ[cuts], kind="stable")].tolist():
        left, right = ends.pop(cut), starts.pop(cut + 1)
        size, held = right.last - left.first + 1, left.held + right.held
        if (differ[cut] <= DROP or held < size) and (passages := whole(left.first, right.last)):
            left.passages, held = passages, size
        else:
            left.passages += right.passages
        left.last, left.held = right.last, held
        ends[left.last] = left
    return starts[0].passages


def passages_between(x: list[int], y: list[int], a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Aligned passages (start and end in ``a``, start and end in ``b``, equal words) of two texts' word hashes."""
    covered = np.zeros(len(a), dtype=bool)
    for chain in chains(x, y):
        chain = [k for k in chain if not covered[x[k]]]
        if chain:
            for passage in chain_passages(np.array([x[k] for k in chain]), np.array([y[k] for k in chain]), a, b):
                covered[passage[0] : passage[1]] = True
                yield passage


def aligned(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages of the documents and sources in ``matches`` (doc_id, source_id, and m with the words where both have a seed)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_id, source = None, None
        for batch in batches:
            ids, sources = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = []
            for part in slices(batch.column(4)):
                start, end, first = part.words()
                hashes = span_hashes(part.data, start, end, LOWER_VALUES)
                for k, row in enumerate(range(part.first, part.last)):
                    if sources[row] != source_id:  # rows of one source come together after the join
                        source_id = sources[row]
                        other = next(slices(batch.column(5).slice(row, 1)))
                        source = span_hashes(other.data, *other.words()[:2], LOWER_VALUES)
                    x, y = batch.column(2)[row].as_py(), batch.column(3)[row].as_py()
                    at = first[k]
                    for a, b, c, d, same in passages_between(x, y, hashes[at : first[k + 1]], source):
                        begin = part.offsets[k]
                        rows.append((ids[row], a, b, start[at + a] - begin, end[at + b - 1] - begin, source_id, c, d, same))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 9).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PASSAGE_SCHEMA.split(", ")])

    # Both sides rename both columns, which makes their plans equal: Spark shuffles the texts once and reads them twice.
    own, source = texts.toDF("own_id", "own_text"), texts.toDF("source_id", "source_text")
    paired = matches.join(own, F.col("doc_id") == F.col("own_id")).join(source, "source_id")
    return paired.select(
        "doc_id", "source_id", F.col("m.word").alias("x"), F.col("m.source_word").alias("y"), "own_text", "source_text"
    ).mapInArrow(align, PASSAGE_SCHEMA)


def matched(found: DataFrame) -> DataFrame:
    """Seeds of each document and source; ``found`` has doc_id, word and the first place ``s`` of each seed."""
    return found.where("doc_id <> s.doc_id").groupBy("doc_id", F.col("s.doc_id").alias("source_id")).agg(
        F.collect_list(F.struct("word", F.col("s.word").alias("source_word"))).alias("m")
    )


def with_first(found: DataFrame) -> DataFrame:
    """Seeds that occur more than once, with the first place ``s`` of each."""
    found = found.repartition("seed")  # shuffled once for the groups and the join
    first = found.groupBy("seed").agg(F.min(F.struct("doc_id", "word")).alias("s"), F.count("word").alias("n")).where("n > 1")
    return found.join(first, "seed").select("doc_id", "word", "s")


def open_stretches(shared: DataFrame, passages: DataFrame) -> DataFrame:
    """Stretches (doc_id, spans) of LEAST words or more with common seeds all along, but no exact copy found yet.

    A stretch whose seeds all occur there first is left out: whatever repeats it was matched with it.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for row in range(batch.num_rows):
                word = batch.column(1)[row].values.to_numpy()
                later = batch.column(2)[row].values.to_numpy(zero_copy_only=False)
                order = np.argsort(word)
                word, later = word[order], later[order]
                left = np.ones(len(word), dtype=bool)
                for span in batch.column(3)[row].as_py() or []:
                    left[np.searchsorted(word, span["start_word"]) : np.searchsorted(word, span["end_word"] - SPAN, side="right")] = False
                cuts = np.flatnonzero(np.diff(word) > WINDOW) + 1
                own = []
                for first, after in itertools.pairwise([0, *cuts.tolist(), len(word)]):
                    start, end = max(0, int(word[first]) - WINDOW + 1), int(word[after - 1]) + SPAN + WINDOW - 1
                    if end - start >= LEAST and left[first:after].any() and later[first:after].any():
                        own.append([start, end])
                if own:
                    ids.append(batch.column(0)[row].as_py())
                    found.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.list_(pa.int64())))], ["doc_id", "spans"]
            )

    copies = passages.where("matched = end_word - start_word AND matched = source_end_word - source_start_word")
    copies = copies.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("copies"))
    common = shared.groupBy("doc_id").agg(F.collect_list(F.struct("word", (F.col("doc_id") != F.col("s.doc_id")).alias("later"))).alias("_w"))
    return common.join(copies, "doc_id", "left").select("doc_id", "_w.word", "_w.later", "copies").mapInArrow(
        stretches, "doc_id long, spans array<array<long>>"
    )


def whole_runs(stretches: DataFrame) -> DataFrame:
    """Hashes (seed, doc_id, word) of all runs of LEAST words in the given spans of texts."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                found, bounds = shingle_hashes(part, LEAST)
                for k, row in enumerate(range(part.first, part.last)):
                    own = found[bounds[k] : bounds[k + 1]]
                    at = np.unique(np.concatenate([np.arange(a, min(b - LEAST + 1, len(own))) for a, b in batch.column(2)[row].as_py()]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[at].view(np.int64)), pa.array(np.full(len(at), ids[row])), pa.array(at)], ["seed", "doc_id", "word"]
                    )

    return stretches.select("doc_id", "text", "spans").mapInArrow(runs, "seed long, doc_id long, word long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of LEAST words or more that an earlier document has too.

    ``docs`` has a unique doc_id and text; other columns are ignored. Returns one row per passage and earlier
    document (PASSAGE_SCHEMA): where it is in words and in bytes of the UTF-8 text, and where the source has
    it. The source is the document with the smallest doc_id that has a seed of the passage, so the work grows
    with the number of occurrences, not of their pairs. A-Z count as a-z. Null, empty and short texts have none.

    Earlier documents with parts of a passage can take all its seeds. Where common seeds are left without an
    exact copy, whole runs of LEAST words are therefore matched too; the first document with such a run has
    the passage itself.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", "text")
    shared = stored(with_first(seeds(docs)), f"{folder}/shared")
    pairs = matched(shared).withColumn("_d", F.expr("array_sort(transform(m, p -> p.word - p.source_word))")).where(
        f"exists(zip_with(slice(_d, 2, size(_d)), _d, (p, q) -> p - q), d -> d <= {SHIFT})"
    )
    passages = stored(aligned(pairs.drop("_d"), texts), f"{folder}/passages")

    stretches = stored(open_stretches(shared, passages), f"{folder}/stretches")
    few = stretches.count() <= FEW
    some = texts.join(F.broadcast(stretches) if few else stretches, "doc_id")
    runs = with_first(whole_runs(some))
    known = passages.select(F.col("doc_id").alias("_id"), F.col("start_word").alias("_start"), F.col("end_word").alias("_end"))
    more = aligned(matched(runs), some.select("doc_id", "text"))
    more = more.join(known, F.expr("doc_id = _id AND start_word >= _start AND end_word <= _end"), "left_anti")
    return passages.union(more)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the given passages cut out of their texts; all columns and rows are kept."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, own):
            if text is None or own is None or not len(own):
                return text
            raw, kept, at = text.encode(), [], 0
            for start, end in sorted((s["start_byte"], s["end_byte"]) for s in own):
                kept.append(raw[at : max(at, start)])
                at = max(at, end)
            return b"".join([*kept, raw[at:]]).decode()

        return pd.Series([one(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start_byte", "end_byte")).alias("spans"))
    rows = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("id"), "left")
    text = cut("doc.text", "spans")
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
