"""Combinations of sensor faults against counting every set."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from roadload.operators import faults, parse
from roadload.sources.schemas import FEED_SCHEMAS
from tests.conftest import lines_df, sensor


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5])
def test_sets_are_those_counted_one_by_one(spark, share):
    draw, rows = random.Random(3), []
    for i in range(400):  # made-up fault titles that often come in twos and threes
        titles = draw.choice([[], ["a", "A "], ["é", "a", "z"], ["z", "low"], [None]]) + draw.choices(["a", "b", "low", None], k=draw.randint(0, 3))
        rows.append(sensor(f"v{i}", [], notifications=[{"notificationType": "warn", "title": t, "message": "m"} for t in titles]))
    lines = [(f"raw/sensor/2031-05-0{5 + i % 3}/a.json", i, x) for i, x in enumerate([*rows, *rows[:50]])]
    lines.append(("raw/sensor/2031-05-05/b.json", 1, '{"bvrId": 1, "notifications": "none"}'))
    records = parse.parse_feed(lines_df(spark, lines), FEED_SCHEMAS["sensor"], with_digest=True)
    known = [x for r in rows if (x := sorted({n["title"] for n in r["notifications"]} - {None}))]
    counts = Counter(c for x in known for n in range(1, len(x) + 1) for c in combinations(x, n))
    expected = {}
    for titles, n in counts.items():
        if len(titles) > 1 and n >= share * len(known):
            chance = 1.0
            for t in titles:
                chance *= counts[t,] / len(known)
            expected[titles] = (n, pytest.approx(n / len(known)), pytest.approx(n / len(known) / chance))
    found = faults.fault_combinations(records, share).collect()
    assert {tuple(r.titles): tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert faults.fault_combinations(records.where("false"), share).count() == 0
