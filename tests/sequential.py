"""Literal batch-by-batch dimension maintenance, used as the brute-force reference.

It applies every landed file in (ingestion_ts, file_path) order exactly as the type 1 and
type 2 rules state, one batch at a time, on the driver.  Only tests use it.
"""

from __future__ import annotations

import pandas as pd


def _same(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b


def scd1(rows: pd.DataFrame, key: str, attrs: list[str]) -> dict:
    state: dict = {}
    rows = rows[rows[key].notna()].sort_values(["ingestion_ts", "file_path"], kind="stable")
    for (ts, _fp), batch in rows.groupby(["ingestion_ts", "file_path"], sort=True):
        for rec in batch.to_dict("records"):
            k = rec[key]
            if k in state:
                state[k].update({a: rec[a] for a in attrs})
                state[k]["updated_at"] = ts
            else:
                state[k] = {**{a: rec[a] for a in attrs}, "created_at": ts, "updated_at": None}
    return state


def scd2(rows: pd.DataFrame, key: str, tracked: list[str], expire_missing_by: str | None = None) -> list[dict]:
    versions: list[dict] = []
    current: dict = {}
    next_sk = 1
    rows = rows[rows[key].notna()]
    for (ts, _fp), batch in rows.groupby(["ingestion_ts", "file_path"], sort=True):
        new = []
        for rec in batch.sort_values(key).to_dict("records"):
            k = rec[key]
            cur = current.get(k)
            if cur is not None and all(_same(cur[c], rec[c]) for c in tracked):
                continue
            if cur is not None:
                cur.update(valid_to=ts, ingestion_ts=ts, is_current=False)
            v = {key: k, **{c: rec[c] for c in tracked}, "valid_from": ts, "valid_to": None,
                 "is_current": True, "ingestion_ts": ts, "record_hash": rec["record_hash"]}
            new.append(v)
            current[k] = v
        for v in sorted(new, key=lambda v: v[key]):
            v["sk"] = next_sk
            next_sk += 1
            versions.append(v)
        if expire_missing_by:
            groups = set(batch[expire_missing_by].dropna())
            present = set(batch[key])
            for k, cur in list(current.items()):
                if cur["is_current"] and cur[expire_missing_by] in groups and k not in present:
                    cur.update(valid_to=ts, ingestion_ts=ts, is_current=False)
        current = {k: v for k, v in current.items() if v["is_current"]}
    return versions
