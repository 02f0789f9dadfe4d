"""Set-based slowly changing dimensions equal literal batch-by-batch application."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential
from pitchline.operators import with_sequence_number
from pitchline.plans import gold, silver
from pitchline.sources import read_feed

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _t(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def _players(spark, rows):
    df = spark.createDataFrame(rows, "file_path string, ingestion_ts timestamp, player_id bigint, club_id bigint, "
                                     "player_name string, position string, date_of_birth date, "
                                     "player_nationality string")
    return df.withColumns({"source": F.lit("teams"), "record_hash": F.sha2(F.col("file_path"), 256)})


def canon(v):
    """One comparable form for values coming from Spark or pandas."""
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _compare_scd2(dim: pd.DataFrame, ref: list[dict], key: str, sk: str, tracked: list[str]):
    ref = pd.DataFrame(ref).sort_values("sk").reset_index(drop=True)
    dim = dim.sort_values(sk).reset_index(drop=True)
    assert list(dim[sk]) == list(ref["sk"])
    for col in [key, "valid_from", "valid_to", "is_current", "ingestion_ts", "record_hash", *tracked]:
        assert [canon(v) for v in dim[col]] == [canon(v) for v in ref[col]], col


def test_player_versions_on_built_rows(spark):
    # Made-up squad rows covering A -> B -> A, NULL changes, equal batch times and a replayed file.
    rows = [
        ("f1", _t(0), 1, 10, "ann", "back", None, "x"),
        ("f1", _t(0), 2, 10, "bob", "wing", None, None),
        ("f2", _t(7), 1, 11, "ann", "back", None, "x"),
        ("f2", _t(7), 2, 10, "bob", "wing", None, "y"),
        ("f3", _t(7), 1, 10, "ann", "back", None, "x"),
        ("f4", _t(14), 2, 10, "bob", "wing", None, None),
        ("f5", _t(21), 3, None, "cy", None, dt.date(2000, 1, 1), "z"),
        ("f6", _t(28), 3, None, "cy", None, dt.date(2000, 1, 1), "z"),
        ("f7", _t(35), 1, 10, "ann", "back", None, "x"),
    ]
    rows_df = _players(spark, rows)
    dim = gold.dim_players(rows_df).toPandas()
    ref = sequential.scd2(rows_df.toPandas(), "player_id", gold.PLAYER_TRACKED)
    _compare_scd2(dim, ref, "player_id", "player_sk", gold.PLAYER_TRACKED)
    assert dim.groupby("player_id")["is_current"].sum().max() == 1


def test_manager_versions_close_replaced_managers(spark):
    # Made-up coach rows: club 10 replaces manager 1 by 2, manager 1 reappears at club 11,
    # then returns to club 10 unchanged and must open a new version.
    rows = [
        ("f1", _t(0), 1, 10), ("f1", _t(0), 3, 11),
        ("f2", _t(7), 2, 10), ("f2", _t(7), 3, 11),
        ("f3", _t(14), 2, 10),
        ("f4", _t(21), 1, 10),
        ("f5", _t(28), 1, 10), ("f5", _t(28), 4, 11),
    ]
    df = spark.createDataFrame(rows, "file_path string, ingestion_ts timestamp, manager_id bigint, club_id bigint")
    df = df.withColumns({"manager_name": F.lit("m"), "date_of_birth": F.lit(None).cast("date"),
                         "manager_nationality": F.lit(None).cast("string"),
                         "contract_start_date": F.lit(None).cast("date"),
                         "contract_end_date": F.lit(None).cast("date"), "source": F.lit("teams"),
                         "record_hash": F.sha2(F.concat_ws("|", "file_path", "manager_id"), 256)})
    dim = gold.dim_managers(df).toPandas()
    ref = sequential.scd2(df.toPandas(), "manager_id", gold.MANAGER_TRACKED, expire_missing_by="club_id")
    _compare_scd2(dim, ref, "manager_id", "manager_sk", gold.MANAGER_TRACKED)
    assert dim.groupby("manager_id")["is_current"].sum().max() == 1


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_dimensions_equal_sequential_fold_on_feeds(spark, folder, request):
    root = request.getfixturevalue(folder)
    docs = read_feed(spark, root, "teams")
    sp = silver.players_from_docs(docs)
    sm = silver.managers_from_docs(docs)
    _compare_scd2(gold.dim_players(sp).toPandas(),
                  sequential.scd2(sp.toPandas(), "player_id", gold.PLAYER_TRACKED),
                  "player_id", "player_sk", gold.PLAYER_TRACKED)
    _compare_scd2(gold.dim_managers(sm).toPandas(),
                  sequential.scd2(sm.toPandas(), "manager_id", gold.MANAGER_TRACKED, expire_missing_by="club_id"),
                  "manager_id", "manager_sk", gold.MANAGER_TRACKED)
    clubs = gold.dim_clubs(silver.clubs_from_docs(docs)).toPandas().set_index("club_id")
    ref = sequential.scd1(silver.clubs_from_docs(docs).toPandas(), "club_id", gold.CLUB_ATTRS)
    assert set(clubs.index) == set(ref)
    for k, v in ref.items():
        for col in [*gold.CLUB_ATTRS, "created_at", "updated_at"]:
            assert canon(v[col]) == canon(clubs.loc[k, col]), (k, col)


def test_replaying_a_batch_changes_nothing(spark, tiny):
    sp = silver.players_from_docs(read_feed(spark, tiny, "teams"))
    once = gold.dim_players(sp).orderBy("player_sk").collect()
    twice = gold.dim_players(sp.unionByName(sp).dropDuplicates(["file_path", "player_id"])).orderBy("player_sk").collect()
    assert once == twice


def test_sequence_number_equals_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("a"), (F.col("id") % 3).alias("b"))
    numbered = with_sequence_number(df, ["a", "b"], "n", offset=10).orderBy("a", "b").collect()
    assert [r["n"] for r in numbered] == list(range(11, 5011))


def test_facts_carry_the_version_in_post(spark, tiny):
    """Each snapshot has the manager version valid then, each scorer the current player version."""
    g = gold.Gold(spark, tiny)
    managers = [r for r in g.dim_managers().collect()]
    rows = g.fact_standings().collect()
    for row in rows:
        valid = [m.manager_sk for m in managers if m.club_id == row.club_id and m.valid_from <= row.ingestion_ts
                 and (m.valid_to is None or row.ingestion_ts < m.valid_to)]
        assert row.manager_sk == max(valid, default=None)
    assert rows and len({(r.file_path, r.club_id) for r in rows}) == len(rows)
    current = {r.player_id: r.player_sk for r in g.dim_players().where("is_current").collect()}
    scorers = g.fact_scorers().collect()
    assert scorers and all(current[r.player_id] == r.player_sk for r in scorers)
