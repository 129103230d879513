"""Published counts never let a reader work out a small one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starmart.plans.publication import hide_small_counts, publishable_arrival_counts
from starmart.sources import inputs


def check(published: dict, true: Counter, smallest: int) -> None:
    """``published`` maps places to counts (None: hidden); ``true`` holds the counts before small lines were joined."""
    total = sum(true.values())
    assert published["all", "all"] == (total if total >= smallest else None)
    cells = {k: n for k, n in published.items() if "all" not in k}
    rows, columns = {r for r, _ in cells}, {c for _, c in cells}
    # Joined lines take every line that has no name of its own.
    merged = Counter()
    for (r, c), n in true.items():
        merged[r if r in rows else "other", c if c in columns else "other"] += n
    assert all(n == merged[k] and n >= smallest for k, n in cells.items() if n is not None)
    assert all(k in cells for k in merged)
    for side, lines in enumerate((rows, columns)):
        for line in lines:
            n = sum(v for k, v in merged.items() if k[side] == line)
            assert published[(line, "all") if side == 0 else ("all", line)] == (n if n >= smallest else None)
            assert n >= smallest or total < smallest
        if "other" in lines:
            assert len({k[side] for k in true} - lines) != 1
    hidden = {k for k, n in cells.items() if n is None}
    if total < smallest:
        return
    for r, c in (k for k in hidden if 0 < merged[k] < smallest):
        # Another table with one more here has the same totals and the same published counts.
        assert any(
            {(r, c2), (r2, c), (r2, c2)} <= hidden and merged[r, c2] and merged[r2, c]
            for r2 in rows - {r} for c2 in columns - {c}
        ), (r, c)


@pytest.mark.parametrize("seed", range(6))
def test_small_counts_stay_unknown(spark, seed):
    rng = random.Random(seed)
    true = Counter()
    for _ in range(rng.choice([3, 12, 40, 90])):
        true[f"r{min(int(rng.expovariate(0.3)), 11)}", f"c{min(int(rng.expovariate(0.3)), 9)}"] += rng.choice([1, 2, 5, 30, 400])
    counts = spark.createDataFrame([(*k, n) for k, n in true.items()], "r string, c string, n bigint")
    got = hide_small_counts(counts, "r", "c", 10).collect()
    assert len({(r, c) for r, c, _ in got}) == len(got)
    check({(r, c): n for r, c, n in got}, true, 10)


def test_no_counts_give_no_rows(spark):
    assert hide_small_counts(spark.createDataFrame([], "r string, c string, n bigint"), "r", "c").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrivals(spark, data_dir, folder):
    arrivals = inputs.read_arrivals(spark, f"{data_dir}/{folder}")
    last = {}
    for record, filed, country, state in arrivals.select("cicid", "dtadfile", "i94cit", "i94addr").collect():
        day = int(filed) if filed and len(filed) == 8 and filed.isdigit() else 0
        country = int(country) if country is not None and country == country else -1
        last[record] = max(last.get(record, (0, -1, "")), (day, country, state or ""))
    known = lambda state: state if len(state) == 2 and state.isascii() and state.isalpha() and state.isupper() else "unknown"
    true = Counter((str(c) if 0 <= c <= 999 else "unknown", known(s)) for _, c, s in last.values())
    got = publishable_arrival_counts(arrivals).collect()
    check({(r, c): n for r, c, n in got}, true, 10)
