"""Preference formatting against a plain comparison of turn lists."""

from courtvalue.llm.preferences import format_preferences

SCHEMA = "pair_id long, chosen boolean, turn long, role string, text string, part int"


def _expected(yes, no):
    n = 0
    while n < min(len(yes), len(no)) and yes[n] == no[n]:
        n += 1
    show = lambda t: (f"<|{t[0] or ''}|>\n", f"{t[1] or ''}<|end|>\n")
    pieces = lambda turns: [piece for t in turns[n:] for piece in ((show(t)[0], False), (show(t)[1], t[0] == "assistant"))]
    return "".join("".join(show(t)) for t in yes[:n]), pieces(yes), pieces(no)


def test_parts(spark):
    # Made-up conversations: a late difference, none, one side shorter, one side missing, nulls.
    hello, yes, no = ("user", "hi"), ("assistant", "yes"), ("assistant", "no")
    pairs = {
        1: ([hello, yes, hello, yes], [hello, yes, hello, no]),
        2: ([hello, yes], [hello, yes]),
        3: ([hello, yes, hello], [hello]),
        4: ([hello, yes], []),
        5: ([("user", None), yes], [("user", None), (None, "no")]),
        6: ([yes, hello, hello], [no, hello, hello]),
        7: ([hello, ("assistant", "word " * 200_000)], [hello, no]),
    }
    rows = [(p, s, i, *t, 0) for p, sides in pairs.items() for s, turns in zip((True, False), sides) for i, t in enumerate(turns)]
    rows += rows[:3] + [(None, True, 0, "user", "x", 0), (9, None, 0, "user", "x", 0)]
    found = format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.pair_id for r in found) == sorted(pairs)
    for r in found:
        pieces = [[tuple(p) for p in side] for side in (r.chosen, r.rejected)]
        assert (r.prompt, *pieces) == _expected(*pairs[r.pair_id])


def test_empty(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
