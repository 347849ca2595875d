"""As-of join against a lookup row by row."""

from __future__ import annotations

import datetime as dt
import random

from courtvalue.operators.asof import asof_join


def test_newest_earlier_row(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)

    def rows(n):  # two thirds of them have one key; some keys and times are missing
        return [(i, rng.choice(["hot"] * 8 + ["a", "b", "c", None]), rng.choice([None] + [start + dt.timedelta(days=rng.randrange(400))] * 30)) for i in range(n)]

    left, right = rows(400), rows(60)
    found = asof_join(
        spark.createDataFrame(left, "id long, k string, t timestamp"), spark.createDataFrame(right, "rid long, k string, since timestamp"), ["k"], "t", "since"
    )
    want = {}
    for i, k, t in left:
        earlier = [(since, rid) for rid, rk, since in right if k is not None and rk == k and t is not None and since is not None and since <= t]
        want[i] = max(earlier)[1] if earlier else None
    got = found.collect()
    assert len(got) == len(left) and {r.id: r.found and r.found.rid for r in got} == want
    assert asof_join(found.drop("found").limit(0), found.drop("found"), ["k"], "t", "t").count() == 0
