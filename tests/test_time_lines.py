"""Which version counts at a moment, and the nearest mark before and after one."""

from __future__ import annotations

import datetime as dt
import random

from pitchline.operators import with_nearest_mark
from pitchline.operators.scd import highest_valid_version

START = dt.datetime(2024, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def test_highest_valid_version_matches_a_check_of_every_day(spark):
    random.seed(1)
    spans = sorted((random.randint(0, 90), random.choice([None, *range(0, 100)]), club) for club in (1, 2, 3) for _ in range(25))
    spans = [(sk, club, a, b) for sk, (a, b, club) in enumerate(spans)]
    versions = spark.createDataFrame([(sk, c, day(a), day(b)) for sk, c, a, b in spans] + [(999, None, day(0), None)],
                                     "manager_sk long, club_id long, valid_from timestamp, valid_to timestamp")
    found = highest_valid_version(versions, "club_id", "manager_sk").collect()
    assert len({(r.club_id, r.valid_from) for r in found}) == len(found)
    for club in (1, 2, 3):
        for n in range(100):
            want = max((sk for sk, c, a, b in spans if c == club and a <= n and (b is None or n < b)), default=None)
            marks = [r for r in found if r.club_id == club and r.valid_from <= day(n)]
            assert (max(marks, key=lambda r: r.valid_from).manager_sk if marks else None) == want


def test_nearest_marks_match_a_search(spark):
    random.seed(2)
    rows = [(random.choice([1, 2, None]), day(random.randint(0, 400)), i) for i in range(80)]
    marks = [(random.choice([1, 2, None]), day(random.randint(0, 400)), random.choice("abc")) for _ in range(30)]
    left = spark.createDataFrame(rows, "club_id long, at timestamp, n int")
    right = spark.createDataFrame(marks, "club_id long, at timestamp, path string")
    for later in (False, True):
        found = {r.n: r.mark and (r.mark.at, r.mark.path) for r in with_nearest_mark(left, right, ["club_id"], "at", "mark", later).collect()}
        for club, at, n in rows:
            fits = [(t, p) for c, t, p in marks if c == club and (t > at if later else t <= at)]
            best = (min if later else max)((t for t, _ in fits), default=None)
            assert found[n] == max((m for m in fits if m[0] == best), default=None)
