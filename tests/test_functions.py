"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchline.functions import (
    club_name_key,
    normalize_text,
    parse_loose_date,
    percent,
    ratio_2dp,
    record_hash,
    whole_number,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_text_trims_spaces_only_and_lowercases(spark):
    assert _one(spark, normalize_text, "  Ärla  FC ") == "ärla  fc"
    assert _one(spark, normalize_text, " X ") == " x"
    assert _one(spark, normalize_text, "İSTAN") == "i̇stan"
    assert _one(spark, normalize_text, None) is None
    assert _one(spark, lambda c: normalize_text(c, lower=False), " TLA ") == "TLA"


def test_parse_loose_date_accepts_three_shapes(spark):
    cases = {
        "2001-02-03": dt.date(2001, 2, 3),
        "2025-07": dt.date(2025, 7, 1),
        "1999": dt.date(1999, 1, 1),
        "2023-02-30": None,
        "2023-13": None,
        "unknown": None,
        " 2001-02-03": None,
        "2001-2-3": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", parse_loose_date(F.col("v")).alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_whole_number(spark):
    cases = {"2025": 2025, " 2024 ": 2024, "+7": 7, "2025.0": None, "x": None, "99999999999": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", whole_number(F.col("v")).alias("n")).collect()
    assert {r["v"]: r["n"] for r in rows} == cases


def _py_round(n: int, d: int, scale: int = 1):
    if d == 0:
        return None
    q = (Decimal(n * scale) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(-300, 300)), min_size=1, max_size=40))
def test_exact_ratio_rounding_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", ratio_2dp(F.col("n"), F.col("d")).alias("r"),
                    percent(F.col("n"), F.col("d")).alias("p")).collect()
    for row in got:
        assert row["r"] == _py_round(row["n"], row["d"])
        assert row["p"] == _py_round(row["n"], row["d"], 100)


def test_ratio_rounding_edge_cases(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (-1, 8), (5, 0), (None, 3), (3, None)], "n bigint, d bigint")
    got = [r["r"] for r in df.select(ratio_2dp(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.58, 0.13, -0.13, None, None, None]


def test_record_hash_joins_non_null_values(spark):
    df = spark.createDataFrame([(7, "ann", None, dt.date(2001, 2, 3))], "a bigint, b string, c string, d date")
    got = df.select(record_hash(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("h")).first()["h"]
    assert got == hashlib.sha256("7||ann||2001-02-03".encode()).hexdigest()


def test_club_name_key_examples(spark):
    cases = {"Birch & Vale FC": "birch  vale", "Dune AFC": "dune afc", "  North-End fc ": "northend",
             "FC Porto": "fc porto", "Stone FC FC": "stone fc"}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", club_name_key(F.col("v")).alias("k")).collect()
    assert {r["v"]: r["k"] for r in rows} == cases
