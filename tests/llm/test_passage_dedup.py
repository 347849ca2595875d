"""Repeated passages: planted ones are found with their bounds, clean texts are left alone."""

import itertools
import random

from courtvalue.llm.passage_dedup import GAP, SEED, chains, repeated_passages, without_passages

SCHEMA = "doc_id long, text string, start_byte int, source_id string"


def test_planted_passages(spark):
    # Made-up texts: one passage copied into many, once with changed, missing and added words.
    rng = random.Random(8)
    fresh = lambda n: [f"{rng.choice('äbcd')}{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(120)
    fuzzy = list(passage)
    for i in (20, 51, 90):
        fuzzy[i] = "changed"
    del fuzzy[70]
    fuzzy.insert(35, "added")
    texts = {1: fresh(80) + passage + fresh(70), 2: fresh(300), 3: passage[:40] + fresh(100)}
    texts |= {i: fresh(30 + i) + [w.replace('b', 'B') for w in passage] + fresh(40) for i in range(4, 40)}
    texts[50] = fresh(33) + fuzzy + fresh(60)
    rows = [(i, rng.choice([" ", "\n"]).join(t), 0, "x") for i, t in texts.items()] + [(90, None, 0, "x"), (91, "", 0, "x"), (92, "a b", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    passages = repeated_passages(docs)
    found = {r.doc_id: r for r in passages.collect()}
    assert set(found) == {*range(4, 40), 50}
    for i in range(4, 40):
        assert (found[i].start_word, found[i].end_word, found[i].source_id) == (30 + i, 150 + i, 1)
    assert abs(found[50].start_word - 33) <= 2 and abs(found[50].end_word - 153) <= 2
    left = {r.doc_id: r for r in without_passages(docs, passages).collect()}
    assert len(left) == len(rows) and list(left[1]) == list(rows[0])
    for i in range(4, 40):
        assert left[i].text.split() == texts[i][: 30 + i] + texts[i][150 + i :]


def test_two_passages_of_one_source(spark):
    # Made-up texts: two passages in the same order, with other words between them.
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    one, two = fresh(100), fresh(100)
    gaps = {2: 60, 3: 150, 4: 400}
    texts = {1: fresh(20) + one + fresh(90) + two} | {i: fresh(30) + one + fresh(n) + two + fresh(30) for i, n in gaps.items()}
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x") for i, t in texts.items()], SCHEMA)
    found = sorted((r.doc_id, r.start_word, r.end_word) for r in repeated_passages(docs).collect())
    assert found == sorted((i, a, a + 100) for i, n in gaps.items() for a in (30, 130 + n))


def test_share_found_with_changed_words(spark):
    # Made-up texts: for each share of changed words 100 passages of 60 to 120 words, and some with every eighth word changed.
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    texts, kinds = {}, {5: 0.99, 10: 0.97, 20: 0.8, "eighth": 0.97}
    for kind in kinds:
        for _ in range(100):
            passage = fresh(rng.randrange(60, 121))
            n = len(passage)
            changed = range(7, n, 8) if kind == "eighth" else rng.sample(range(n), n * kind // 100)
            copy = [f"x{i}" if i in changed else w for i, w in enumerate(passage)]
            texts[len(texts)] = (None, fresh(40) + passage + fresh(40))
            texts[len(texts)] = (kind, fresh(30) + copy + fresh(50))
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x") for i, (_, t) in texts.items()], SCHEMA)
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert all(source == doc - 1 for doc, source in found)
    share = {k: sum(texts[d][0] == k for d, _ in found) / 100 for k in kinds}
    assert all(share[k] >= least for k, least in kinds.items()), share


def test_earlier_documents_with_parts_of_a_passage(spark):
    # Made-up texts: two earlier documents hold all seeds of a passage, but neither enough of it.
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(60)
    texts = {1: fresh(40) + passage[:46] + fresh(40), 2: fresh(25) + passage[15:] + fresh(40)}
    texts |= {10: fresh(30) + passage + fresh(50), 20: fresh(70) + passage + fresh(20)}
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x") for i, t in texts.items()], SCHEMA)
    found = [(r.doc_id, r.source_id, r.start_word, r.end_word, r.source_start_word) for r in repeated_passages(docs).collect()]
    assert found == [(20, 10, 70, 130, 30)]


def test_best_chain_against_all_chains():
    rng = random.Random(2)
    for _ in range(60):
        points = [(rng.randrange(60), rng.randrange(60)) for _ in range(7)]
        value = lambda c: SEED * len(c) - GAP * (c[-1][0] - c[0][0] + c[-1][1] - c[0][1])
        ordered = [c for n in range(1, 8) for c in itertools.combinations(sorted(points), n)]
        ordered = [c for c in ordered if all(p[0] < q[0] and p[1] < q[1] for p, q in itertools.pairwise(c))]
        best = chains([p[0] for p in points], [p[1] for p in points])[0]
        assert abs(value([points[i] for i in best]) - max(map(value, ordered))) < 1e-9


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(none).count() == 0 and without_passages(none, repeated_passages(none)).count() == 0


def test_cutting_keeps_rows_and_columns(spark):
    # Made-up rows: a doc_id that occurs twice, a null text and columns with the names of results.
    docs = spark.createDataFrame([(1, "one two three", 7, 8), (1, "one two three", 9, 8), (2, None, 7, 8)], "doc_id long, text string, _id int, spans int")
    spans = spark.createDataFrame([(1, 4, 8), (2, 0, 1)], "doc_id long, start_byte long, end_byte long")
    cut = without_passages(docs, spans)
    assert cut.columns == docs.columns and sorted((r.doc_id, r._id, r.text) for r in cut.collect()) == [(1, 7, "one three"), (1, 9, "one three"), (2, 7, None)]
