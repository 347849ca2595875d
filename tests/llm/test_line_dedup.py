"""Repeated lines against a comparison of all pairs."""

import random
import re

from courtvalue.llm import line_dedup
from courtvalue.llm.line_dedup import repeated_lines, without_lines
from courtvalue.session import stored

SCHEMA = "doc_id long, text string, line string, gone int"


def _set(line):
    words = re.findall(r"[^ \t\x0b\f\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in line))
    return frozenset(words)


def test_matches_all_pairs(spark):
    # Made-up lines: copies with few and many changed words, short ones, blank ones, null and empty texts.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["The", "É"]
    pool = []
    for _ in range(12):
        line = [rng.choice(words) for _ in range(rng.choice([2, 5, 9, 40, 90]))]
        for _ in range(9):
            pool.append(rng.choice(["", " ", "\t"]) + " ".join(line) + rng.choice(["", " "]))
            line = list(line)
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(words)
    pool += ["", "  ", "w1"]
    docs = {i: "\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for i in range(45)} | {50: None, 51: ""}
    places = [((d, i), _set(line)) for d, t in docs.items() if t is not None for i, line in enumerate(t.split("\n"))]
    want = {}
    for p, own in places:
        for q, other in places:
            if own and other and q < p and 100 * len(own & other) >= 80 * len(own | other):
                want[p] = min(want.get(p, q), q)
    table = spark.createDataFrame([(d, t, "x", 0) for d, t in docs.items()], SCHEMA)
    lines = repeated_lines(table)
    assert {(r.doc_id, r.line) for r in lines.collect()} == set(want)
    left = {r.doc_id: r.text for r in without_lines(table, lines).collect()}
    for d, t in docs.items():
        assert left[d] == (t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in want))


def test_ordinary_lines_with_a_changed_word(spark):
    # Made-up lines of 15 words, one of them changed in the copy; a doc_id occurs twice, and a text is very long.
    lines = [" ".join(f"{name}{i}" for i in range(15)) for name in ("a", "b", "c")]
    long = "\n".join(f"x{i} y{i} z{i}" for i in range(100_000))
    docs = [(1, "\n".join(lines)), (2, lines[0].replace("a7", "new") + "\n" + lines[1].replace("b0", "new").replace("b1", "more")), (3, long), (4, lines[2]), (4, "other words")]
    table = spark.createDataFrame([(d, t, t, 1, 2) for d, t in docs], "doc_id long, text string, _id string, id int, _gone int")
    found = repeated_lines(table)
    assert sorted(tuple(r) for r in found.collect()) == [(2, 0, 1, 0), (4, 0, 1, 2)]
    cut = without_lines(table, found)
    assert cut.columns == table.columns and cut.count() == 5


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_lines(none).count() == 0 and without_lines(none, repeated_lines(none)).count() == 0


def test_near_copies_do_not_meet_in_all_pairs(spark, monkeypatch):
    # Made-up copies of one line, each with another changed word.
    line = [f"w{i}" for i in range(40)]
    texts = [" ".join([*line[: i % 40], f"new{i}", *line[i % 40 + 1 :]]) for i in range(300)]
    compared = []

    def counting(rows, path):
        kept = stored(rows, path)
        compared.extend([kept.count()] if {"place_a", "place_b"} <= set(kept.columns) else [])
        return kept

    monkeypatch.setattr(line_dedup, "stored", counting)
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.count() == 299 and sum(compared) < 20 * 300


def test_loose_copies_are_verified_with_few_lines(spark, monkeypatch):
    # Made-up copies of one line, each with other words changed at random: many are only just similar to one another.
    rng = random.Random(5)
    line = [f"w{i}" for i in range(70)]
    texts = [" ".join(f"new{i}x{k}" if rng.random() < 0.05 else w for k, w in enumerate(line)) for i in range(600)]
    sets, verified = [_set(t) for t in texts], []
    want = {i for i, own in enumerate(sets) if any(100 * len(own & s) >= 80 * len(own | s) for s in sets[:i])}
    similar = line_dedup.similar

    def counting(pairs, *others):
        verified.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(line_dedup, "similar", counting)
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == want and sum(verified) < 5 * 600
