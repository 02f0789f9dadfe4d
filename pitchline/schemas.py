"""Declared schemas of the landed feed documents and of the published tables.

Raw documents are never schema-inferred: inference costs a pass over the data, and
all-NULL fields would infer as strings.  Declaring the schema also lets the Parquet
reader prune nested fields that a job does not touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING_FIELDS = [
    ("file_path", _S),
    ("competition_id", _L),
    ("fetched_at", _TS),
    ("landed_at", _TS),
]

COMPETITION = _struct(("id", _L), ("name", _S), ("code", _S), ("type", _S))

SEASON = _struct(
    ("id", _L), ("startDate", _S), ("endDate", _S), ("currentMatchday", _L),
)

TEAM_SEASON = _struct(
    ("id", _L), ("startDate", _S), ("endDate", _S), ("currentMatchday", _L),
    ("winner", _struct(("id", _L), ("name", _S))),
)

COACH = _struct(
    ("id", _L), ("name", _S), ("dateOfBirth", _S), ("nationality", _S),
    ("contract", _struct(("start", _S), ("until", _S))),
)

SQUAD_MEMBER = _struct(
    ("id", _L), ("name", _S), ("position", _S), ("dateOfBirth", _S), ("nationality", _S),
)

TEAM = _struct(
    ("id", _L), ("name", _S), ("shortName", _S), ("tla", _S), ("crest", _S),
    ("address", _S), ("website", _S), ("founded", _L), ("clubColors", _S), ("venue", _S),
    ("runningCompetitions", T.ArrayType(COMPETITION)),
    ("coach", COACH),
    ("squad", T.ArrayType(SQUAD_MEMBER)),
)

TEAM_DOCS = _struct(
    *LANDING_FIELDS,
    ("filters", _struct(("season", _S))),
    ("competition", COMPETITION),
    ("season", TEAM_SEASON),
    ("teams", T.ArrayType(TEAM)),
)

TABLE_ENTRY = _struct(
    ("position", _L),
    ("team", _struct(("id", _L), ("name", _S), ("shortName", _S), ("tla", _S), ("crest", _S))),
    ("playedGames", _L), ("won", _L), ("draw", _L), ("lost", _L), ("points", _L),
    ("goalsFor", _L), ("goalsAgainst", _L), ("goalDifference", _L),
)

STANDING_DOCS = _struct(
    *LANDING_FIELDS,
    ("filters", _struct(("season", _S))),
    ("competition", COMPETITION),
    ("season", SEASON),
    ("standings", T.ArrayType(_struct(
        ("stage", _S), ("type", _S), ("group", _S), ("table", T.ArrayType(TABLE_ENTRY)),
    ))),
)

SCORER = _struct(
    ("player", _struct(
        ("id", _L), ("name", _S), ("firstName", _S), ("lastName", _S), ("dateOfBirth", _S),
        ("nationality", _S), ("section", _S), ("position", _S),
    )),
    ("team", _struct(("id", _L), ("name", _S))),
    ("playedMatches", _L), ("goals", _L), ("assists", _L), ("penalties", _L),
)

SCORER_DOCS = _struct(
    *LANDING_FIELDS,
    ("filters", _struct(("season", _S), ("limit", _L))),
    ("competition", COMPETITION),
    ("season", SEASON),
    ("scorers", T.ArrayType(SCORER)),
)

MATCH_DOCS = _struct(
    *LANDING_FIELDS,
    ("season", _struct(("id", _L))),
    ("matches", T.ArrayType(_struct(
        ("id", _L), ("utcDate", _S), ("status", _S), ("matchday", _L),
        ("homeTeam", _struct(("id", _L))), ("awayTeam", _struct(("id", _L))),
        ("score", _struct(("fullTime", _struct(("home", _L), ("away", _L))))),
    ))),
)

LANDING_MANIFEST = _struct(
    ("endpoint", _S), ("folder", _S), ("file_name", _S), ("competition_id", _L),
    ("enabled", T.BooleanType()),
)

COMPETITION_LIST = _struct(
    ("competition_id", _L), ("name", _S), ("code", _S), ("type", _S),
    ("area", _struct(("name", _S), ("code", _S))), ("plan", _S), ("emblem", _S),
    ("last_updated", _TS),
)

# Feed name -> (document table name, declared schema).  The feed names are the landing
# folder names used by the manifest.
FEEDS = {
    "teams": ("team_docs", TEAM_DOCS),
    "standings": ("standing_docs", STANDING_DOCS),
    "scorers": ("scorer_docs", SCORER_DOCS),
}

_SIMPLE = {
    "bigint": _L, "int": T.IntegerType(), "string": _S, "timestamp": _TS,
    "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
}


def _flat(ddl: str) -> T.StructType:
    """Struct of flat columns from 'name type, ...' (no session needed, unlike fromDDL)."""
    pairs = [item.split() for item in ddl.split(",")]
    return T.StructType([T.StructField(n, _SIMPLE[t], True) for n, t in pairs])


# Published gold dimension schemas, used to create empty typed tables.
DIM_CLUBS = _flat(
    "club_id bigint, football_club string, club_abbreviation string, club_logo string, "
    "club_address string, club_website string, founded bigint, venue string, "
    "data_source string, created_at timestamp, updated_at timestamp"
)
DIM_SEASON = _flat(
    "season_id bigint, competition_id bigint, season_name string, season_year int, "
    "season_start_date date, season_end_date date, current_matchday bigint, winner_id bigint, "
    "source string, created_at timestamp, updated_at timestamp"
)
DIM_MANAGERS = _flat(
    "manager_sk bigint, manager_id bigint, club_id bigint, manager_name string, "
    "date_of_birth date, manager_nationality string, contract_start_date date, "
    "contract_end_date date, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "ingestion_ts timestamp, source string, record_hash string"
)
DIM_PLAYERS = _flat(
    "player_sk bigint, player_id bigint, club_id bigint, player_name string, position string, "
    "date_of_birth date, player_nationality string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean, ingestion_ts timestamp, source string, record_hash string"
)


def prune(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of ``schema`` reached by dotted ``paths`` (arrays are walked through).

    Reading Parquet with a pruned schema reads only those leaf columns, so an extractor
    that needs player ids never reads crests or addresses.  A path ending at a struct
    keeps the whole struct.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if node.get(part) is True:
                break
            if i == len(parts) - 1:
                node[part] = True
            else:
                node = node.setdefault(part, {})

    def build(dtype: T.DataType, node) -> T.DataType:
        if node is True:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(build(dtype.elementType, node), dtype.containsNull)
        if isinstance(dtype, T.StructType):
            return T.StructType([T.StructField(f.name, build(f.dataType, node[f.name]), f.nullable)
                                 for f in dtype.fields if f.name in node])
        raise ValueError(f"cannot select nested fields {sorted(node)} of {dtype.simpleString()}")

    return build(schema, tree)
