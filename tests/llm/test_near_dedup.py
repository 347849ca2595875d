"""Near-duplicates against a comparison of all pairs."""

import random
import re

from courtvalue.llm.near_dedup import ROWS, bands_for, near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(texts):
    sets = {d: _shingles(t) for d, t in texts.items()}
    label = {d: d for d in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and label[a] != label[b] and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in texts}


def test_matches_all_pairs(spark):
    # Made-up texts: chains of ever more edited copies, exact copies, short, empty and null texts.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)] + ["É", "été", "Ab"]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "One two  three", "a b c d e", "a b c d e f"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([60, 150, 400]))]
        for _ in range(14):
            texts.append(rng.choice([" ", "\n"]).join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 3, 9])):
                text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    by_id = dict(enumerate(texts, 10))
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in by_id.items()], "doc_id long, text string, n int, band string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == _expected(by_id)


def test_bands_miss_few_pairs():
    for percent in (50, 80, 85, 95):
        assert (1 - (percent / 100) ** ROWS) ** (2 * bands_for(percent)) <= 1e-6
    assert bands_for(85) == 12 and bands_for(100) == 1


def test_small_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == _expected({r.doc_id: r.text for r in docs.collect()})
    assert near_duplicates(docs.where("doc_id < 0")).count() == 0
