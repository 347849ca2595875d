"""Rank documents for texts by the words they share, with the Best Position Algorithm.

Tasks take the documents in blocks. A block has one list per term, its documents by falling impact.
A search reads the lists from their tops and looks up each document that it meets in all the other
lists at once. In every list the best position is the last one before which all have been seen. No
document that is left can score more than the impacts at the best positions together, so a search
ends as soon as that is less than the lowest score it would return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.segments import LOWER_VALUES, PUNCTUATION, Slice, counted, gather, slices, span_hashes
from courtvalue.llm.vectors import ranked
from courtvalue.session import ensure_checkpoint_dir

#: Terms of queries that are sent to all tasks at once; more queries are searched in several passes.
TERMS_AT_ONCE = 1_000_000

#: Occurrences of terms in documents (counted once a document) from which on a block is searched.
BLOCK = 2_000_000

#: Positions read in each list before the first test whether to end; twice as many before each further one.
READ = 64

#: How much the length of a document counts, in percent.
LENGTH_SHARE = 50


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all documents, and where each document's begin. A-Z count as a-z."""
    start, end, first = part.words(PUNCTUATION)
    return span_hashes(part.data, start, end, LOWER_VALUES), first


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms (item_id, term) of each query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch.column(1)):
                found, first = terms(part)
                owner = np.repeat(ids[part.first : part.last], np.diff(first))
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(found.view(np.int64))], ["item_id", "term"])

    named = queries.where(F.col("item_id").isNotNull()).select("item_id", "text")
    return named.mapInArrow(split, "item_id long, term long").distinct()


@dataclass
class Collection:
    """What scores need to know of all documents. ``words`` are the sorted terms of the queries."""

    words: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def length_norm(self, n: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + (LENGTH_SHARE * n * self.n_docs) // self.n_terms


def occurrences(part: Slice, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term (as index in ``words``) and frequency of each term that a document has; terms in each document."""
    found, first = terms(part)
    n_terms = np.diff(first)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    known = np.flatnonzero(words[at] == found)
    owner = np.repeat(np.arange(len(n_terms)), n_terms)
    keys, times = counted(owner[known] * len(words) + at[known])
    return keys // len(words), keys % len(words), times, n_terms


def collection_of(docs: DataFrame, words: np.ndarray) -> Collection:
    """Count the documents with terms, all their terms, and the documents that hold each of ``words``."""
    size = len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, term, _, n_terms = occurrences(part, words)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += [np.count_nonzero(n_terms), n_terms.sum()]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    total = np.zeros(size + 2, dtype=np.int64)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    n_docs, n_terms = total[size:].tolist()
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in total[:size].tolist()]
    return Collection(words, np.array(weights, dtype=np.int64), n_docs, n_terms)


class Block:
    """Lists of some documents by term, and each document's places in them."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_words: int):
        self.ids, self.term, self.impact = ids, term, impact
        order = np.lexsort((-impact, term))
        self.listed, self.falling = doc[order], impact[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.begin = np.searchsorted(term[order], np.arange(n_words + 1))
        self.own = np.searchsorted(doc, np.arange(len(ids) + 1))

    def search(self, wanted: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the block's documents into the k best (scores and ids, best first) of a query with these terms."""
        wanted = wanted[self.begin[wanted] < self.begin[wanted + 1]]
        weight = np.zeros(len(weights), dtype=np.int64)
        weight[wanted] = weights[wanted]
        asked = np.zeros(len(weights), dtype=bool)
        asked[wanted] = True
        seen, met = np.zeros(len(self.listed), dtype=bool), np.zeros(len(self.ids), dtype=bool)
        read, best, end = self.begin[wanted].copy(), self.begin[wanted].copy(), self.begin[wanted + 1]
        step = READ
        while (best < end).any():
            size = np.minimum(step, end - read)
            at = np.repeat(read - (np.cumsum(size) - size), size) + np.arange(size.sum())
            read, step = read + size, 2 * step
            docs = np.unique(self.listed[at])
            docs = docs[~met[docs]]
            met[docs] = True
            if len(docs):
                # Each new document's places in all lists of the query, and so its whole score.
                first, size = self.own[docs], self.own[docs + 1] - self.own[docs]
                own = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
                found = np.add.reduceat(weight[self.term[own]] * self.impact[own], np.cumsum(size) - size)
                seen[self.place[own[asked[self.term[own]]]]] = True
                good = found >= (scores[-1] if len(scores) == k else 1)
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[docs[good]]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
            for i in np.flatnonzero(best < end).tolist():
                while best[i] < end[i] and seen[best[i]]:
                    run = seen[best[i] : min(end[i], best[i] + step)]
                    best[i] += len(run) if run.all() else int(run.argmin())
            left = best < end
            # Lists that were seen to their end hold no further document.
            most = int((weights[wanted[left]] * self.falling[np.maximum(best[left] - 1, self.begin[wanted[left]])]).sum())
            if len(scores) == k and scores[-1] > most:
                break
        return scores, ids


def search_blocks(docs: DataFrame, queries: dict[int, np.ndarray], known: Collection, k: int) -> DataFrame:
    """Each task's k best documents (query_id, vec_id, score) of every query; ``queries`` has indices of terms by id."""
    sent = docs.sparkSession.sparkContext.broadcast((queries, known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, known = sent.value
        none = np.zeros(0, dtype=np.int64)
        best = {item: (none, none) for item in queries}
        held: list[tuple[np.ndarray, ...]] = []

        def finish() -> None:
            before = np.cumsum([0, *(len(h[0]) for h in held)])
            ids, term, impact = (np.concatenate([h[i] for h in held]) for i in (0, 2, 3))
            doc = np.concatenate([h[1] + n for h, n in zip(held, before, strict=False)])
            block = Block(ids, doc, term, impact, len(known.words))
            for item, wanted in queries.items():
                best[item] = block.search(wanted, known.weights, k, *best[item])
            held.clear()

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch.column(1)):
                doc, term, times, n_terms = occurrences(part, known.words)
                impact = (1_000_000_000 * times) // (1000 * times + 20 * known.length_norm(n_terms)[doc])
                held.append((ids[part.first : part.last], doc, term, impact))
                if sum(len(h[1]) for h in held) >= BLOCK:
                    finish()
        if held:
            finish()
        items = np.repeat(np.array(list(best), dtype=np.int64), [len(ids) for _, ids in best.values()])
        scores, ids = (np.concatenate([none, *(b[i] for b in best.values())]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(search, "query_id long, vec_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest scores for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Returns item_id, rank
    from 1, doc_id and score, equal scores by ascending doc_id. Documents without any term of a query are not
    returned for it. Null and empty texts have no terms. Rows without doc_id or item_id take no part. Documents
    that repeat a doc_id count one by one; queries that repeat an item_id are one query with the terms of all.
    Terms are compared by 64-bit hashes. An empty table on either side gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    asked = query_terms(queries).checkpoint()
    passes = asked.count() // TERMS_AT_ONCE + 1
    found = None
    for turn in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toArrow()
        items, words = (rows[c].to_numpy().astype(np.int64) for c in ("item_id", "term"))
        words, index = np.unique(words.view(np.uint64), return_inverse=True)
        if not len(words):
            continue
        order = np.argsort(items, kind="stable")
        names, first = np.unique(items[order], return_index=True)
        known = collection_of(docs.where(F.col("doc_id").isNotNull()), words)
        own = search_blocks(docs, dict(zip(names.tolist(), np.split(index[order], first[1:]), strict=True)), known, k)
        found = own if found is None else found.union(own)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    return ranked(found, k).select(F.col("query_id").alias("item_id"), "rank", F.col("vec_id").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by their words."""
    docs, queries = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, queries)
