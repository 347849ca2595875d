"""Lexical search against scores of all pairs, and how much of the lists a search reads."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from courtvalue.llm import lexical_search
from courtvalue.llm.lexical_search import Block, benchmark_matches, best_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, queries, k=50):
    """(item_id, rank, doc_id, score) from the scores of all pairs of (id, text)."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(d, Counter(terms(text))) for d, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in asked.items():
        scores = []
        for d, own in counts:
            m = 50 + (50 * sum(own.values()) * n_docs) // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1_000_000_000 * own[w] // (1000 * own[w] + 20 * m))
                for w in words if own[w]
            )
            if score > 0:
                scores.append((-score, d))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block", [lexical_search.BLOCK, 5000])
def test_benchmark_against_all_pairs(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    docs, queries = (spark.read.parquet(f"{sf001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = [tuple(r) for r in benchmark_matches(spark, sf001).collect()]
    assert sorted(found) == plain([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in queries])


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 3)
    # Made-up texts: null, empty, no terms, equal ones, repeated ids, and a very long text.
    texts = [(1, None), (2, ""), (3, "!?"), (4, "a b"), (5, "A-b"), (5, "a b"), (6, "b c " * 200_000), (7, "é É x"), (8, "a")]
    queries = [(1, "a, b"), (1, "c"), (2, None), (3, "zz"), (4, "É a"), (5, "b " * 9)]
    docs = spark.createDataFrame([(d, t, 0) for d, t in [*texts, (None, "a b c")]], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*queries, (None, "a")], "item_id long, text string")
    assert sorted(tuple(r) for r in best_documents(docs, asked, 3).collect()) == plain(texts, queries, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, item_id long")
    assert best_documents(none, some).count() == best_documents(some, none).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(5)
    n = 20_000
    doc, term = np.repeat(np.arange(n), 2), np.tile([0, 1], n)
    impact = np.repeat((1e6 * rng.random(n) ** 8).astype(np.int64), 2) + rng.integers(0, 100, 2 * n)
    block = Block(np.arange(n), doc, term, impact, 2)
    looked_up = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            looked_up.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    block.place = block.place.view(Counted)
    none = np.zeros(0, dtype=np.int64)
    scores, ids = block.search(np.array([0, 1]), np.array([3, 2]), 10, none, none)
    total = 3 * impact[::2] + 2 * impact[1::2]
    assert ids.tolist() == np.lexsort((np.arange(n), -total))[:10].tolist() and scores.tolist() == total[ids].tolist()
    assert sum(looked_up) < n / 20
