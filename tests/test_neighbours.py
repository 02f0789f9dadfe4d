"""Neighbouring rows and running minima across the borders of periods."""

from __future__ import annotations

import datetime as dt
import random

from pitchline.operators import with_neighbours
from pitchline.operators.relational import least_of_later

START = dt.datetime(2024, 1, 1)


def _rows(seed):
    random.seed(seed)
    days = [None, *random.choices(range(400), k=150)]
    return [(random.choice([None, 1, 2]), None if d is None else START + dt.timedelta(days=d), f"f{i:03d}", random.choice([None, i]))
            for i, d in enumerate(days)]


def test_neighbours_equal_a_plain_walk(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k long, t timestamp, f string, v long")
    got = {r.f: (r._first, r.prev_v, r.next_f) for r in with_neighbours(df, ["k"], ["t", "f"], ["v"], ["f"]).collect()}
    expected = {}
    for key in (None, 1, 2):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or START, r[2]))
        for i, r in enumerate(own):
            expected[r[2]] = (i == 0, own[i - 1][3] if i else None, own[i + 1][2] if i + 1 < len(own) else None)
    assert got == expected


def test_least_of_later(spark):
    rows = {(k, t): (k, t, v) for k, t, _, v in _rows(2) if k and t}.values()
    got = least_of_later(spark.createDataFrame(list(rows), "k long, t timestamp, v long"), ["k"], "t", "v", "m").collect()
    for r in got:
        assert r.m == min((v for k, t, v in rows if k == r.k and t > r.t and v is not None), default=None)
