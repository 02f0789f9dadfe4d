"""Landed JSON files with damaged lines and changed fields."""

from __future__ import annotations

import json
from pathlib import Path

from pitchline.plans import pipeline
from pitchline.session import checkpoint_root
from pitchline.sources import Warehouse


def document(path, **changes):
    """A made-up standings document."""
    entry = {"position": 1, "team": {"id": 7, "name": "Made FC"}, "playedGames": 3, "points": 9}
    return {"file_path": path, "competition_id": 1, "fetched_at": "2025-03-01T10:00:00Z", "landed_at": "2025-03-01T11:00:00Z",
            "filters": {"season": "2024"}, "season": {"id": 5}, "standings": [{"type": "TOTAL", "table": [entry]}], **changes}


def land(folder, name, lines):
    for feed in ("teams", "standings", "scorers"):
        (folder / feed).mkdir(exist_ok=True)
    (folder / "standings" / name).write_text("\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines))


def state(wh):
    bronze = sorted(map(tuple, pipeline.read_layer(wh, "bronze_standings").select("file_path", "competition_id", "team_id", "points").collect()))
    report = {(str(r.fetch_date), r.issue, r.field): r.documents for r in pipeline.json_report(wh).collect()}
    return bronze, report


def test_damaged_lines_are_kept_once_and_changes_reported(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "warehouse"))
    landing.mkdir()
    cut = json.dumps(document("cut"))[:-1]
    twice = document("d", standings=[{"type": 1, "table": [{"team": {"id": "8", "city": "X"}, "points": 1}]}])
    land(landing, "2025-03-01.json", [
        document("a"), document("a"), cut, "", "[1, 2]", document(None), document("b", competition_id="1", season={"id": 5, "revision": 1}), twice])
    pipeline.load_json(wh, str(landing))
    bronze, report = state(wh)
    assert bronze == [("a", 1, 7, 9), ("b", 1, 7, 9), ("d", 1, 8, 1)]
    day = "2025-03-01"
    assert report == {
        (day, "malformed", None): 2, (day, "no_file_path", None): 1, (day, "changed_type", "competition_id"): 1,
        (day, "new_field", "season.revision"): 1, (day, "changed_type", "standings.type"): 1,
        (day, "changed_type", "standings.table.team.id"): 1, (day, "new_field", "standings.table.team.city"): 1}
    kept = wh.read_loads(pipeline.QUARANTINE, wh.loads(pipeline.QUARANTINE))
    assert cut in {r.line for r in kept.collect()}

    loads = {name: wh.loads(name) for name in (pipeline.QUARANTINE, pipeline.REGISTRY, pipeline.CHANGES)}
    pipeline.load_json(wh, str(landing))
    assert loads == {name: wh.loads(name) for name in loads} and state(wh) == (bronze, report)

    land(landing, "2025-03-02.json", [document("c"), cut])
    pipeline.load_json(wh, str(landing))
    assert state(wh) == (sorted([*bronze, ("c", 1, 7, 9)]), report | {("2025-03-02", "malformed", None): 1})


def test_parsed_copies_go_once_they_are_loaded(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "warehouse"))
    landing.mkdir()
    land(landing, "2025-03-01.json", [document("a")])
    shared = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {*shared.glob("parsed-*")}
    pipeline.load_json(wh, str(landing))
    assert {*shared.glob("parsed-*")} == before
    assert state(wh)[0] == [("a", 1, 7, 9)]
