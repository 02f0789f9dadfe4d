"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is one self-contained statement over the landed document tables,
registered as views under their table names.  The statements are written from the
job definitions, independently of the Spark code, and serve as test oracles: the
tests run them in DuckDB and compare with the Spark results.  Ratios are rounded with
exact integer arithmetic, because DuckDB's ``round`` of a double can differ from a
half-away-from-zero decimal rounding.
"""

from __future__ import annotations


def norm(x: str) -> str:
    """Trim U+0020 spaces and lower-case with full case mapping (dotted capital I)."""
    return f"lower(replace(trim({x}, ' '), 'İ', 'i̇'))"


def loose_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x} || '-01', '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x} || '-01-01', '%Y-%m-%d') AS DATE) END)")


def whole(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END)")


def ratio2(n: str, d: str) -> str:
    """n / d rounded half away from zero to 2 decimals, NULL when d is 0 or NULL."""
    n, d = f"CAST({n} AS BIGINT)", f"CAST({d} AS BIGINT)"
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"CAST((200 * abs({n}) + abs({d})) // (2 * abs({d})) AS DOUBLE) / 100 END)")


def pct(n: str, d: str) -> str:
    return ratio2(f"100 * CAST({n} AS BIGINT)", d)


def distinct_files(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at) = 1)"


def cte(**parts: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in parts.items()) + "\n"


# ---------------------------------------------------------------- bronze

B_TEAMS = (f"SELECT file_path, fetched_at AS ingestion_ts, competition_id, filters, competition, season, "
           f"unnest(teams) AS t FROM {distinct_files('team_docs')}")

BRONZE_CLUBS = cte(tm=B_TEAMS) + """
SELECT file_path, ingestion_ts, competition_id, t.id AS club_id, t.name AS name, t.shortName AS short_name,
  t.tla AS tla, t.crest AS crest, t.address AS address, t.website AS website, t.founded AS founded,
  t.clubColors AS club_colors, t.venue AS venue,
  list_sort(list_distinct(list_filter(list_transform(coalesce(t.runningCompetitions, []), lambda x: x.name),
    lambda x: x IS NOT NULL))) AS running_competitions
FROM tm"""

BRONZE_MANAGERS = cte(tm=B_TEAMS) + """
SELECT file_path, ingestion_ts, competition_id, t.id AS club_id, t.coach.id AS manager_id,
  t.coach.name AS manager_name, t.coach.dateOfBirth AS date_of_birth, t.coach.nationality AS nationality,
  t.coach.contract.start AS contract_start_date, t.coach.contract.until AS contract_end_date
FROM tm"""

B_PLAYERS_BODY = """SELECT file_path, ingestion_ts, competition_id, club_id, club_name, p.id AS player_id,
  p.name AS player_name, p.position AS position, p.dateOfBirth AS date_of_birth, p.nationality AS nationality
FROM (SELECT file_path, ingestion_ts, competition_id, t.id AS club_id, t.name AS club_name, unnest(t.squad) AS p
      FROM tm)"""

BRONZE_PLAYERS = cte(tm=B_TEAMS) + B_PLAYERS_BODY

B_SEASON_BODY = f"""SELECT file_path, fetched_at AS ingestion_ts, competition_id, season.id AS season_id,
  competition.name AS season_name, filters.season AS season_year, season.startDate AS season_start_date,
  season.endDate AS season_end_date, season.currentMatchday AS current_matchday, season.winner.id AS winner_id
FROM {distinct_files('team_docs')}"""

BRONZE_SEASON = B_SEASON_BODY

B_STANDINGS_BODY = f"""SELECT file_path, ingestion_ts, competition_id, season_id, season_year, table_index,
  g.type AS table_type, e.position AS position, e.team.id AS team_id, e.team.name AS team_name,
  e.team.shortName AS team_short_name, e.team.tla AS team_tla, e.team.crest AS team_crest,
  e.playedGames AS played_games, e.won AS won, e.draw AS draw, e.lost AS lost, e.points AS points,
  e.goalsFor AS goals_for, e.goalsAgainst AS goals_against, e.goalDifference AS goal_difference
FROM (SELECT *, unnest(g."table") AS e FROM (
  SELECT file_path, fetched_at AS ingestion_ts, competition_id, season.id AS season_id,
    filters.season AS season_year, unnest(standings) AS g,
    CAST(generate_subscripts(standings, 1) - 1 AS INTEGER) AS table_index
  FROM {distinct_files('standing_docs')}))"""

BRONZE_STANDINGS = B_STANDINGS_BODY

B_SCORERS_INDEXED = f"""SELECT file_path, ingestion_ts, competition_id, season_id, s.player.id AS player_id,
  s.player.name AS player_name, s.player.section AS section, s.team.id AS club_id, s.team.name AS football_club,
  s.playedMatches AS played_matches, s.goals AS goals, s.assists AS assists, s.penalties AS penalties, item_index
FROM (SELECT file_path, fetched_at AS ingestion_ts, competition_id, season.id AS season_id, unnest(scorers) AS s,
        generate_subscripts(scorers, 1) - 1 AS item_index
      FROM {distinct_files('scorer_docs')})"""

BRONZE_SCORERS = cte(bs=B_SCORERS_INDEXED) + """
SELECT file_path, ingestion_ts, competition_id, season_id, player_id, player_name, section, club_id,
  football_club, played_matches, goals, assists, penalties FROM bs"""

# ---------------------------------------------------------------- silver

S_CLUBS_BODY = f"""SELECT file_path, ingestion_ts, competition_id, club_id, {norm('short_name')} AS football_club,
  trim(tla, ' ') AS club_abbreviation, trim(crest, ' ') AS club_logo, {norm('address')} AS club_address,
  trim(website, ' ') AS club_website, founded, replace(replace({norm('venue')}, '''', ''), '-', '') AS venue,
  'teams' AS data_source
FROM bc"""

SILVER_CLUBS = cte(tm=B_TEAMS, bc=BRONZE_CLUBS.split("\n", 1)[1]) + S_CLUBS_BODY

S_MANAGERS_BODY = f"""SELECT file_path, ingestion_ts, competition_id, manager_id, club_id, manager_name, date_of_birth,
  manager_nationality, contract_start_date, contract_end_date, ingestion_ts AS valid_from,
  CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current, 'teams' AS source,
  sha256(concat_ws('||', CAST(manager_id AS VARCHAR), manager_name, manager_nationality,
    CAST(date_of_birth AS VARCHAR), CAST(contract_start_date AS VARCHAR), CAST(contract_end_date AS VARCHAR),
    CAST(club_id AS VARCHAR))) AS record_hash
FROM (SELECT file_path, ingestion_ts, competition_id, manager_id, club_id, {norm('manager_name')} AS manager_name,
        {loose_date('date_of_birth')} AS date_of_birth, {norm('nationality')} AS manager_nationality,
        {loose_date('contract_start_date')} AS contract_start_date,
        {loose_date('contract_end_date')} AS contract_end_date
      FROM bm WHERE manager_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY file_path, manager_id ORDER BY club_id) = 1)"""

SILVER_MANAGERS = cte(tm=B_TEAMS, bm=BRONZE_MANAGERS.split("\n", 1)[1]) + S_MANAGERS_BODY

S_PLAYERS_BODY = f"""SELECT file_path, ingestion_ts, competition_id, player_id, club_id, player_name, position,
  date_of_birth, player_nationality, ingestion_ts AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to,
  true AS is_current, 'teams' AS source,
  sha256(concat_ws('||', CAST(player_id AS VARCHAR), CAST(club_id AS VARCHAR), player_name, position,
    CAST(date_of_birth AS VARCHAR), player_nationality)) AS record_hash
FROM (SELECT file_path, ingestion_ts, competition_id, player_id, club_id, {norm('player_name')} AS player_name,
        {norm("replace(position, '-', ' ')")} AS position, {loose_date('date_of_birth')} AS date_of_birth,
        {norm('nationality')} AS player_nationality
      FROM bp WHERE player_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY file_path, player_id ORDER BY club_id) = 1)"""

SILVER_PLAYERS = cte(tm=B_TEAMS, bp=B_PLAYERS_BODY) + S_PLAYERS_BODY

S_SEASON_BODY = f"""SELECT file_path, ingestion_ts, competition_id, season_id, season_name,
  {whole('season_year')} AS season_year, {loose_date('season_start_date')} AS season_start_date,
  {loose_date('season_end_date')} AS season_end_date, current_matchday, winner_id, 'teams' AS source
FROM bsn"""

SILVER_SEASON = cte(bsn=B_SEASON_BODY) + S_SEASON_BODY

S_STANDINGS_BODY = f"""SELECT file_path, ingestion_ts, competition_id, season_id, {whole('season_year')} AS season_year,
  team_id AS club_id, played_games AS total_games_played, won, draw, lost, goals_for AS total_goals_scored,
  goals_against AS total_goals_conceded, goal_difference, points, 'standings' AS source
FROM bst WHERE table_index = 0 AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path, team_id ORDER BY position) = 1"""

SILVER_STANDINGS = cte(bst=B_STANDINGS_BODY) + S_STANDINGS_BODY

S_SCORERS_BODY = """SELECT file_path, ingestion_ts, competition_id, season_id, player_id, club_id,
  played_matches AS total_matches_played, goals, coalesce(assists, 0) AS assists, coalesce(penalties, 0) AS penalties
FROM bs WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path, player_id ORDER BY item_index) = 1"""

SILVER_SCORERS = cte(bs=B_SCORERS_INDEXED) + S_SCORERS_BODY

# Shared CTE chains for the layers above silver.
SILVER = {
    "tm": B_TEAMS,
    "bc": BRONZE_CLUBS.split("\n", 1)[1],
    "bm": BRONZE_MANAGERS.split("\n", 1)[1],
    "bp": B_PLAYERS_BODY,
    "bsn": B_SEASON_BODY,
    "bst": B_STANDINGS_BODY,
    "bs": B_SCORERS_INDEXED,
    "s_clubs": S_CLUBS_BODY,
    "s_managers": S_MANAGERS_BODY,
    "s_players": S_PLAYERS_BODY,
    "s_season": S_SEASON_BODY,
    "s_standings": S_STANDINGS_BODY,
    "s_scorers": S_SCORERS_BODY,
}

# ---------------------------------------------------------------- gold

D_CLUBS_BODY = """SELECT l.club_id, football_club, club_abbreviation, club_logo, club_address, club_website, founded,
  venue, data_source, a.created_at, CASE WHEN a.n > 1 THEN a.last_at END AS updated_at
FROM (SELECT * FROM s_clubs WHERE club_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY ingestion_ts DESC, file_path DESC) = 1) l
JOIN (SELECT club_id, min(ingestion_ts) AS created_at, max(ingestion_ts) AS last_at, count(DISTINCT file_path) AS n
      FROM s_clubs WHERE club_id IS NOT NULL GROUP BY club_id) a ON l.club_id = a.club_id"""

DIM_CLUBS_SCD1 = cte(**SILVER) + D_CLUBS_BODY

D_SEASON_BODY = """SELECT l.season_id, competition_id, season_name, season_year, season_start_date, season_end_date,
  current_matchday, winner_id, source, a.created_at, CASE WHEN a.n > 1 THEN a.last_at END AS updated_at
FROM (SELECT * FROM s_season WHERE season_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY ingestion_ts DESC, file_path DESC) = 1) l
JOIN (SELECT season_id, min(ingestion_ts) AS created_at, max(ingestion_ts) AS last_at,
        count(DISTINCT file_path) AS n
      FROM s_season WHERE season_id IS NOT NULL GROUP BY season_id) a ON l.season_id = a.season_id"""

DIM_SEASON_SCD1 = cte(**SILVER) + D_SEASON_BODY

_P_TRACKED = ["club_id", "player_name", "position", "date_of_birth", "player_nationality"]
_M_TRACKED = ["club_id", "manager_name", "date_of_birth", "manager_nationality", "contract_start_date",
              "contract_end_date"]


def _changed(cols: list[str], key: str) -> str:
    w = f"OVER (PARTITION BY {key} ORDER BY ingestion_ts, file_path)"
    return " OR ".join(f"{c} IS DISTINCT FROM lag({c}) {w}" for c in cols)


D_PLAYERS_BODY = f"""SELECT row_number() OVER (ORDER BY valid_from, file_path, player_id) AS player_sk, player_id,
  {', '.join(_P_TRACKED)}, valid_from, valid_to, valid_to IS NULL AS is_current,
  coalesce(valid_to, valid_from) AS ingestion_ts, source, record_hash
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from, file_path) AS valid_to
      FROM (SELECT player_id, {', '.join(_P_TRACKED)}, ingestion_ts AS valid_from, file_path, source, record_hash
            FROM (SELECT *, (lag(player_id) OVER (PARTITION BY player_id ORDER BY ingestion_ts, file_path) IS NULL
                             OR {_changed(_P_TRACKED, 'player_id')}) AS is_new
                  FROM s_players)
            WHERE is_new))"""

DIM_PLAYERS_SCD2 = cte(**SILVER) + D_PLAYERS_BODY

D_MANAGERS_BODY = f"""SELECT row_number() OVER (ORDER BY valid_from, open_file, manager_id) AS manager_sk, manager_id,
  {', '.join(_M_TRACKED)}, valid_from, valid_to, valid_to IS NULL AS is_current,
  coalesce(valid_to, valid_from) AS ingestion_ts, source, record_hash
FROM (
  SELECT *, coalesce(closed_at, lead(valid_from) OVER (PARTITION BY manager_id ORDER BY version)) AS valid_to
  FROM (
    SELECT manager_id, version,
      arg_min_null(club_id, ingestion_ts::VARCHAR || file_path) AS club_id,
      arg_min_null(manager_name, ingestion_ts::VARCHAR || file_path) AS manager_name,
      arg_min_null(date_of_birth, ingestion_ts::VARCHAR || file_path) AS date_of_birth,
      arg_min_null(manager_nationality, ingestion_ts::VARCHAR || file_path) AS manager_nationality,
      arg_min_null(contract_start_date, ingestion_ts::VARCHAR || file_path) AS contract_start_date,
      arg_min_null(contract_end_date, ingestion_ts::VARCHAR || file_path) AS contract_end_date,
      arg_min_null(source, ingestion_ts::VARCHAR || file_path) AS source,
      arg_min_null(record_hash, ingestion_ts::VARCHAR || file_path) AS record_hash,
      arg_min_null(file_path, ingestion_ts::VARCHAR || file_path) AS open_file,
      min(ingestion_ts) AS valid_from, max(closed_at) AS closed_at
    FROM (
      SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY manager_id ORDER BY ingestion_ts, file_path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
      FROM (
        SELECT *, (lag(manager_id) OVER mw IS NULL OR {_changed(_M_TRACKED, 'manager_id')}
                   OR lag(closed_at) OVER mw IS NOT NULL) AS is_new
        FROM (
          SELECT r.*, CASE WHEN c.next_ts IS NOT NULL AND (
                   lead(r.ingestion_ts) OVER (PARTITION BY r.manager_id ORDER BY r.ingestion_ts, r.file_path) IS NULL
                   OR (c.next_ts, c.next_file) < (
                     lead(r.ingestion_ts) OVER (PARTITION BY r.manager_id ORDER BY r.ingestion_ts, r.file_path),
                     lead(r.file_path) OVER (PARTITION BY r.manager_id ORDER BY r.ingestion_ts, r.file_path)))
                 THEN c.next_ts END AS closed_at
          FROM s_managers r
          LEFT JOIN (SELECT club_id, ingestion_ts, file_path,
                       lead(ingestion_ts) OVER (PARTITION BY club_id ORDER BY ingestion_ts, file_path) AS next_ts,
                       lead(file_path) OVER (PARTITION BY club_id ORDER BY ingestion_ts, file_path) AS next_file
                     FROM (SELECT DISTINCT club_id, ingestion_ts, file_path FROM s_managers
                           WHERE club_id IS NOT NULL)) c
            ON r.club_id = c.club_id AND r.ingestion_ts = c.ingestion_ts AND r.file_path = c.file_path)
        WINDOW mw AS (PARTITION BY manager_id ORDER BY ingestion_ts, file_path)))
    GROUP BY manager_id, version))"""

DIM_MANAGERS_SCD2 = cte(**SILVER) + D_MANAGERS_BODY

GOLD = {**SILVER, "d_clubs": D_CLUBS_BODY, "d_season": D_SEASON_BODY, "d_players": D_PLAYERS_BODY,
        "d_managers": D_MANAGERS_BODY}

F_STANDINGS_BODY = """SELECT s.file_path, s.ingestion_ts, s.competition_id, s.season_id, s.season_year, s.club_id,
  (SELECT max(m.manager_sk) FROM d_managers m WHERE m.club_id = s.club_id AND m.valid_from <= s.ingestion_ts
     AND (m.valid_to IS NULL OR s.ingestion_ts < m.valid_to)) AS manager_sk,
  s.total_games_played, s.won, s.draw, s.lost, s.total_goals_scored, s.total_goals_conceded, s.goal_difference,
  s.points, s.source
FROM s_standings s WHERE s.club_id IN (SELECT club_id FROM d_players WHERE club_id IS NOT NULL)"""

F_SCORERS_BODY = """SELECT p.player_sk, s.player_id, s.club_id, s.competition_id, s.season_id, s.total_matches_played,
  s.goals, s.assists, s.penalties
FROM s_scorers s
JOIN (SELECT competition_id, file_path FROM scorer_docs
      QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY fetched_at DESC, file_path DESC) = 1) l
  ON s.competition_id = l.competition_id AND s.file_path = l.file_path
JOIN (SELECT player_id, player_sk FROM d_players WHERE is_current) p ON s.player_id = p.player_id"""

FACTS = {**GOLD, "f_standings": F_STANDINGS_BODY, "f_scorers": F_SCORERS_BODY}

PLAYER_VERSION_HISTORY = cte(**SILVER, d_players=D_PLAYERS_BODY) + """
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY valid_from, player_sk) AS INTEGER)
    AS version_number, player_sk, club_id, position, player_nationality, valid_from, valid_to, is_current
FROM d_players WHERE player_id IN (SELECT player_id FROM d_players GROUP BY player_id HAVING count(*) >= 2)"""

# ---------------------------------------------------------------- views

V_LEAGUE_STANDING = """SELECT f.club_id, f.season_id, f.season_year, f.competition_id, c.football_club,
  c.club_abbreviation, f.total_games_played, f.won, f.draw, f.lost, f.total_goals_scored, f.total_goals_conceded,
  f.goal_difference, f.points
FROM (SELECT * FROM f_standings
      QUALIFY row_number() OVER (PARTITION BY club_id, season_id ORDER BY ingestion_ts DESC, file_path DESC) = 1) f
JOIN d_clubs c ON f.club_id = c.club_id"""

LEAGUE_STANDING = cte(**FACTS) + V_LEAGUE_STANDING

CLUB_PERFORMANCE = cte(**FACTS, v_ls=V_LEAGUE_STANDING) + f"""
SELECT l.club_id, l.season_id, s.season_name, l.football_club, {pct('l.won', 'l.total_games_played')}
    AS win_rate_percent, l.total_goals_scored, l.total_goals_conceded, l.points
FROM v_ls l JOIN d_season s ON l.season_id = s.season_id"""

CLUB_LATEST = """SELECT * FROM f_standings
  QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY ingestion_ts DESC, file_path DESC) = 1"""

MANAGER_PERFORMANCE = cte(**FACTS, latest=CLUB_LATEST) + f"""
SELECT m.manager_id, m.manager_name, c.football_club, l.total_games_played, l.won AS total_wins,
  l.lost AS total_losses, l.draw AS total_draws, {pct('l.won', 'l.total_games_played')} AS win_rate_percent
FROM d_managers m JOIN latest l ON m.club_id = l.club_id JOIN d_clubs c ON m.club_id = c.club_id
WHERE m.is_current
ORDER BY win_rate_percent DESC NULLS LAST, m.manager_id"""

MANAGER_TENURE = cte(**GOLD) + """
SELECT m.manager_id, m.manager_name, c.football_club, m.manager_nationality, m.contract_start_date,
  m.contract_end_date, m.is_current,
  CAST(date_diff('day', m.contract_start_date, coalesce(m.contract_end_date, DATE '2026-02-02')) AS BIGINT)
    AS tenure_days
FROM d_managers m JOIN d_clubs c ON m.club_id = c.club_id
WHERE m.is_current AND m.contract_start_date IS NOT NULL
ORDER BY tenure_days DESC, m.manager_id"""


def _positive_rate(n: str, d: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN {ratio2(n, d)} ELSE 0.0 END)"


PLAYER_PERFORMANCE = cte(**FACTS) + f"""
SELECT f.player_id, f.competition_id, p.player_name, c.football_club, f.goals AS total_goals,
  f.assists AS total_assists, {_positive_rate('f.goals', 'f.total_matches_played')} AS goals_per_match,
  {_positive_rate('f.assists', 'f.total_matches_played')} AS assists_per_match
FROM f_scorers f JOIN d_players p ON f.player_id = p.player_id AND p.is_current
JOIN d_clubs c ON p.club_id = c.club_id
WHERE f.total_matches_played >= 1
ORDER BY goals_per_match DESC, f.player_id"""

PLAYER_DEPENDENCY = cte(**FACTS, latest=CLUB_LATEST) + f"""
SELECT t.competition_id, t.club_id, c.football_club, c.club_abbreviation, t.player_id, p.player_name,
  l.total_goals_scored AS club_total_goals, {pct('t.goals', 'l.total_goals_scored')} AS goals_dependency_percent
FROM (SELECT * FROM f_scorers QUALIFY row_number() OVER (PARTITION BY competition_id, club_id
        ORDER BY goals DESC NULLS LAST, player_id) = 1) t
LEFT JOIN latest l ON t.club_id = l.club_id
JOIN d_clubs c ON t.club_id = c.club_id
JOIN d_players p ON t.player_id = p.player_id AND p.is_current
ORDER BY goals_dependency_percent DESC NULLS LAST, t.club_id"""

# ---------------------------------------------------------------- trends

STANDING_MOVEMENT = cte(**SILVER) + """
SELECT file_path, ingestion_ts, competition_id, season_id, club_id, points, rank,
  previous_rank, previous_rank - rank AS places_gained
FROM (SELECT *, CAST(lag(rank) OVER (PARTITION BY club_id, season_id ORDER BY ingestion_ts, file_path) AS INTEGER)
        AS previous_rank
      FROM (SELECT *, CAST(rank() OVER (PARTITION BY file_path ORDER BY points DESC NULLS LAST,
              goal_difference DESC NULLS LAST, total_goals_scored DESC NULLS LAST) AS INTEGER) AS rank
            FROM s_standings))"""

SCORING_INTENSITY = cte(**SILVER) + f"""
SELECT file_path, club_id, season_id, ingestion_ts, {ratio2('total_goals_scored', 'total_games_played')}
    AS goals_per_game, goals_since_previous, games_since_previous,
  {ratio2('goals_since_previous', 'games_since_previous')} AS recent_goals_per_game
FROM (SELECT *, total_goals_scored - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(total_goals_scored) OVER w END
          AS goals_since_previous,
        total_games_played - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(total_games_played) OVER w END
          AS games_since_previous
      FROM s_standings WINDOW w AS (PARTITION BY club_id, season_id ORDER BY ingestion_ts, file_path))"""

PLAYER_CONSISTENCY = cte(**SILVER) + """
SELECT p.competition_id, p.season_id, p.player_id, p.appearances, p.rises, s.snapshots,
  CAST(p.rises AS DOUBLE) / s.snapshots AS consistency
FROM (SELECT competition_id, season_id, player_id, count(*) AS appearances,
        CAST(sum(CASE WHEN c > coalesce(prev_c, 0) THEN 1 ELSE 0 END) AS BIGINT) AS rises
      FROM (SELECT *, lag(c) OVER (PARTITION BY competition_id, season_id, player_id
                                  ORDER BY ingestion_ts, file_path) AS prev_c
            FROM (SELECT *, coalesce(goals, 0) + coalesce(assists, 0) AS c FROM s_scorers))
      GROUP BY ALL) p
JOIN (SELECT competition_id, season_id, count(DISTINCT file_path) AS snapshots FROM s_scorers GROUP BY ALL) s
  ON p.competition_id = s.competition_id AND p.season_id IS NOT DISTINCT FROM s.season_id"""

MANAGER_WIN_TREND = cte(**FACTS) + f"""
SELECT manager_sk, manager_id, club_id, season_id, file_path, ingestion_ts, win_rate_percent,
  win_rate_percent - lag(win_rate_percent) OVER (PARTITION BY manager_sk, season_id
                                                 ORDER BY ingestion_ts, file_path) AS win_rate_change
FROM (SELECT f.manager_sk, m.manager_id, f.club_id, f.season_id, f.file_path, f.ingestion_ts,
        {pct('f.won', 'f.total_games_played')} AS win_rate_percent
      FROM f_standings f JOIN d_managers m ON f.manager_sk = m.manager_sk)"""

# ---------------------------------------------------------------- reports

_TABLE_ORDER = "points DESC NULLS LAST, goal_difference DESC NULLS LAST, total_goals_scored DESC NULLS LAST, club_id"

SEASON_FINAL_TABLE = cte(**GOLD) + f"""
SELECT competition_id, season_id, club_id, final_position, points, goal_difference, total_goals_scored,
  final_position = 1 AS is_champion
FROM (SELECT s.*, CAST(row_number() OVER (PARTITION BY s.season_id ORDER BY {_TABLE_ORDER}) AS INTEGER)
        AS final_position
      FROM s_standings s JOIN (
        SELECT l.season_id, l.file_path FROM (SELECT * FROM s_standings QUALIFY row_number() OVER (
            PARTITION BY season_id ORDER BY ingestion_ts DESC, file_path DESC) = 1) l
        JOIN d_season d ON l.season_id = d.season_id
        WHERE d.season_end_date < CAST(timezone('UTC', l.ingestion_ts) AS DATE)) f
      ON s.season_id = f.season_id AND s.file_path = f.file_path)"""

LEAGUE_TABLE_AS_OF = cte(**SILVER) + f"""
SELECT competition_id, season_id, club_id,
  CAST(row_number() OVER (PARTITION BY competition_id ORDER BY {_TABLE_ORDER}) AS INTEGER) AS position,
  points, total_games_played, goal_difference, ingestion_ts AS snapshot_at
FROM s_standings s
WHERE (competition_id, file_path) IN (
  SELECT (competition_id, file_path) FROM (SELECT * FROM s_standings
    WHERE ingestion_ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY ingestion_ts DESC, file_path DESC) = 1))"""

POINTS_GAP_TO_LEADER = cte(**SILVER) + f"""
SELECT competition_id, season_id, club_id, points,
  first_value(points) OVER w - points AS points_behind, first_value(club_id) OVER w AS leader_club_id
FROM s_standings
WHERE (competition_id, file_path) IN (
  SELECT (competition_id, file_path) FROM (SELECT * FROM s_standings
    QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY ingestion_ts DESC, file_path DESC) = 1))
WINDOW w AS (PARTITION BY competition_id ORDER BY {_TABLE_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

CLUB_FORM_28_DAYS = cte(**SILVER) + """
SELECT s.club_id, s.season_id, s.points, b.points AS points_28_days_before, s.points - b.points AS form_points
FROM (SELECT * FROM s_standings QUALIFY row_number() OVER (PARTITION BY club_id, season_id
        ORDER BY ingestion_ts DESC, file_path DESC) = 1) s
LEFT JOIN LATERAL (SELECT x.points FROM s_standings x WHERE x.club_id = s.club_id AND x.season_id IS NOT DISTINCT FROM s.season_id
                   AND x.ingestion_ts <= s.ingestion_ts - INTERVAL 28 DAY
                   ORDER BY x.ingestion_ts DESC, x.file_path DESC LIMIT 1) b ON true"""

SCORER_LEADERBOARD = cte(**FACTS) + """
SELECT CAST(row_number() OVER (ORDER BY goals DESC NULLS LAST, assists DESC NULLS LAST,
         total_matches_played ASC NULLS LAST, player_id, competition_id) AS INTEGER) AS rank,
  player_id, competition_id, club_id, goals, assists, total_matches_played
FROM f_scorers
ORDER BY rank LIMIT 100"""

GOALS_BY_SECTION = cte(bs=B_SCORERS_INDEXED) + f"""
SELECT b.competition_id, b.season_id, {norm('b.section')} AS section, count(*) AS scorers,
  CAST(coalesce(sum(b.goals), 0) AS BIGINT) AS goals
FROM bs b JOIN (SELECT competition_id, season.id AS season_id, file_path FROM scorer_docs
                QUALIFY row_number() OVER (PARTITION BY competition_id, season.id
                                           ORDER BY fetched_at DESC, file_path DESC) = 1) l
  ON b.competition_id = l.competition_id AND b.season_id IS NOT DISTINCT FROM l.season_id
    AND b.file_path = l.file_path
GROUP BY ALL"""

MANAGER_CHANGES = cte(**SILVER) + """
SELECT club_id, file_path, changed_at, previous_manager_id, new_manager_id
FROM (SELECT club_id, file_path, ingestion_ts AS changed_at, manager_id AS new_manager_id,
        lag(manager_id) OVER (PARTITION BY club_id ORDER BY ingestion_ts, file_path) AS previous_manager_id
      FROM s_managers WHERE club_id IS NOT NULL)
WHERE previous_manager_id IS NOT NULL AND previous_manager_id <> new_manager_id"""

MANAGER_SPELL_RECORD = cte(**FACTS) + f"""
SELECT manager_id, club_id, season_id, spell_start, spell_end, games, wins, draws, losses,
  {pct('wins', 'games')} AS win_rate_percent
FROM (SELECT any_value(manager_id) AS manager_id, club_id, season_id, min(ingestion_ts) AS spell_start,
        max(ingestion_ts) AS spell_end,
        arg_max_null(total_games_played, ord) - coalesce(arg_min_null(b_games, ord), 0) AS games,
        arg_max_null(won, ord) - coalesce(arg_min_null(b_won, ord), 0) AS wins,
        arg_max_null(draw, ord) - coalesce(arg_min_null(b_draw, ord), 0) AS draws,
        arg_max_null(lost, ord) - coalesce(arg_min_null(b_lost, ord), 0) AS losses
      FROM (SELECT *, sum(start) OVER (PARTITION BY club_id, season_id ORDER BY ingestion_ts, file_path
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
            FROM (SELECT f.*, m.manager_id, f.ingestion_ts::VARCHAR || f.file_path AS ord,
                    CASE WHEN m.manager_id IS DISTINCT FROM lag(m.manager_id) OVER w THEN 1 ELSE 0 END AS start,
                    lag(f.total_games_played) OVER w AS b_games, lag(f.won) OVER w AS b_won,
                    lag(f.draw) OVER w AS b_draw, lag(f.lost) OVER w AS b_lost
                  FROM f_standings f LEFT JOIN d_managers m ON f.manager_sk = m.manager_sk
                  WINDOW w AS (PARTITION BY f.club_id, f.season_id ORDER BY f.ingestion_ts, f.file_path)))
      WHERE manager_id IS NOT NULL
      GROUP BY club_id, season_id, spell)"""

PLAYER_TRANSFERS = cte(**SILVER) + """
SELECT player_id, file_path, moved_at, from_club_id, to_club_id
FROM (SELECT player_id, file_path, ingestion_ts AS moved_at, club_id AS to_club_id,
        lag(club_id) OVER w AS from_club_id, row_number() OVER w AS n
      FROM s_players WINDOW w AS (PARTITION BY player_id ORDER BY ingestion_ts, file_path))
WHERE n > 1 AND from_club_id IS DISTINCT FROM to_club_id"""

_LATEST_TEAM_DOC = """SELECT * FROM team_docs QUALIFY row_number() OVER (PARTITION BY competition_id
  ORDER BY fetched_at DESC, file_path DESC) = 1"""

SQUAD_PROFILE = cte(ld=_LATEST_TEAM_DOC) + f"""
SELECT competition_id, club_id,
  CAST(coalesce((SELECT count(DISTINCT p.id) FROM (SELECT unnest(squad) AS p)), 0) AS BIGINT) AS squad_size,
  CAST(coalesce((SELECT count(DISTINCT lower(trim(p.nationality, ' '))) FROM (SELECT unnest(squad) AS p)), 0)
    AS BIGINT) AS nationalities,
  (SELECT avg(date_diff('day', {loose_date('p.dateOfBirth')}, CAST(timezone('UTC', fetched_at) AS DATE)) / 365.25)
   FROM (SELECT unnest(squad) AS p)) AS avg_age_years
FROM (SELECT competition_id, fetched_at, t.id AS club_id, t.squad AS squad FROM (
        SELECT competition_id, fetched_at, unnest(teams) AS t FROM ld))"""

SQUAD_ROSTER_OUTER = cte(ld=_LATEST_TEAM_DOC) + """
SELECT competition_id, club_id, p.id AS player_id, p.name AS player_name, p.position AS position
FROM (SELECT competition_id, t.id AS club_id,
        unnest(CASE WHEN len(coalesce(t.squad, [])) = 0 THEN [NULL] ELSE t.squad END) AS p
      FROM (SELECT competition_id, unnest(teams) AS t FROM ld))"""

COMPETITION_SUMMARY = cte(**SILVER) + f"""
SELECT competition_id, season_id, clubs, matches, goals, {ratio2('goals', 'matches')} AS goals_per_match
FROM (SELECT competition_id, season_id, count(*) AS clubs, CAST(floor(sum(total_games_played) / 2) AS BIGINT)
        AS matches, CAST(sum(total_goals_scored) AS BIGINT) AS goals
      FROM s_standings
      WHERE (competition_id, season_id, file_path) IN (
        SELECT (competition_id, season_id, file_path) FROM (SELECT * FROM s_standings
          QUALIFY row_number() OVER (PARTITION BY competition_id, season_id
                                     ORDER BY ingestion_ts DESC, file_path DESC) = 1))
      GROUP BY ALL)"""

FIRST_SEEN_PLAYERS = cte(tm=B_TEAMS, bp=B_PLAYERS_BODY) + """
SELECT player_id, ingestion_ts AS first_seen_at, competition_id, club_id
FROM bp WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY ingestion_ts, file_path, club_id) = 1"""


def _changed_list(cols: list[str]) -> str:
    w = "OVER (PARTITION BY player_id ORDER BY ingestion_ts, file_path)"
    items = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) {w} THEN '{c}' END" for c in sorted(cols))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CHANGED_PLAYERS_BETWEEN_FETCHES = cte(**SILVER) + f"""
SELECT player_id, file_path, changed_at, changed_columns
FROM (SELECT player_id, file_path, ingestion_ts AS changed_at, {_changed_list(_P_TRACKED)} AS changed_columns,
        row_number() OVER (PARTITION BY player_id ORDER BY ingestion_ts, file_path) AS n
      FROM s_players)
WHERE n > 1 AND len(changed_columns) > 0"""

# ---------------------------------------------------------------- data quality

LANDING_INVENTORY = """
SELECT feed, competition_id, count(*) AS landed_rows, count(DISTINCT file_path) AS distinct_files,
  count(*) - count(DISTINCT file_path) AS duplicate_rows, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at
FROM (SELECT 'teams' AS feed, competition_id, file_path, fetched_at FROM team_docs
      UNION ALL SELECT 'standings', competition_id, file_path, fetched_at FROM standing_docs
      UNION ALL SELECT 'scorers', competition_id, file_path, fetched_at FROM scorer_docs)
GROUP BY ALL"""

_FILES = f"""SELECT 'teams' AS feed, file_path, competition_id, fetched_at, landed_at FROM {distinct_files('team_docs')}
UNION ALL SELECT 'standings', file_path, competition_id, fetched_at, landed_at FROM {distinct_files('standing_docs')}
UNION ALL SELECT 'scorers', file_path, competition_id, fetched_at, landed_at FROM {distinct_files('scorer_docs')}"""

LATE_LANDING_REPORT = cte(files=_FILES) + """
SELECT f.feed, f.file_path, f.competition_id, f.fetched_at, f.landed_at, count(*) AS newer_files_before
FROM files f JOIN files g ON f.feed = g.feed AND f.competition_id = g.competition_id
  AND g.fetched_at > f.fetched_at AND g.landed_at < f.landed_at
GROUP BY ALL"""

VALIDATE_STANDINGS = cte(bst=B_STANDINGS_BODY) + """
SELECT file_path, table_index, position, team_id, rule FROM (
  SELECT *, unnest([
    CASE WHEN team_id IS NULL THEN 'null_team_id' END,
    CASE WHEN (won + draw + lost) <> played_games THEN 'games_mismatch' END,
    CASE WHEN (goals_for - goals_against) <> goal_difference THEN 'goal_difference_mismatch' END,
    CASE WHEN (3 * won + draw) <> points THEN 'points_mismatch' END,
    CASE WHEN played_games IS NULL OR won IS NULL OR draw IS NULL OR lost IS NULL OR points IS NULL
      OR goals_for IS NULL OR goals_against IS NULL OR goal_difference IS NULL THEN 'null_measure' END]) AS rule
  FROM bst)
WHERE rule IS NOT NULL"""

REJECT_NULL_KEYS = f"""
WITH tm AS (SELECT file_path, unnest(teams) AS t, CAST(generate_subscripts(teams, 1) - 1 AS INTEGER) AS i
            FROM {distinct_files('team_docs')})
SELECT 'teams' AS feed, file_path, t.id AS club_id, i AS item_index,
  CASE WHEN t.coach IS NULL THEN 'null_coach' ELSE 'null_manager_id' END AS reason
FROM tm WHERE t.coach IS NULL OR t.coach.id IS NULL
UNION ALL
SELECT 'teams', file_path, club_id, j, 'null_player_id' FROM (
  SELECT file_path, t.id AS club_id, unnest(t.squad) AS p, CAST(generate_subscripts(t.squad, 1) - 1 AS INTEGER) AS j
  FROM tm) WHERE p.id IS NULL
UNION ALL
SELECT 'standings', file_path, CAST(NULL AS BIGINT), e_i, 'null_team_id' FROM (
  SELECT file_path, unnest(g."table") AS e, CAST(generate_subscripts(g."table", 1) - 1 AS INTEGER) AS e_i
  FROM (SELECT file_path, unnest(standings) AS g FROM {distinct_files('standing_docs')})) WHERE e.team.id IS NULL
UNION ALL
SELECT 'scorers', file_path, s.team.id, i, 'null_scorer_key' FROM (
  SELECT file_path, unnest(scorers) AS s, CAST(generate_subscripts(scorers, 1) - 1 AS INTEGER) AS i
  FROM {distinct_files('scorer_docs')}) WHERE s.player.id IS NULL OR s.team.id IS NULL"""

INVALID_DATES_REPORT = f"""
WITH tm AS (SELECT unnest(teams) AS t FROM {distinct_files('team_docs')}),
v AS (
  SELECT 'player_dob' AS field, unnest(list_transform(t.squad, lambda p: p.dateOfBirth)) AS v FROM tm
  UNION ALL SELECT 'manager_dob', t.coach.dateOfBirth FROM tm
  UNION ALL SELECT 'contract_start', t.coach.contract.start FROM tm
  UNION ALL SELECT 'contract_until', t.coach.contract.until FROM tm
  UNION ALL SELECT 'scorer_dob', unnest(list_transform(scorers, lambda s: s.player.dateOfBirth))
    FROM {distinct_files('scorer_docs')})
SELECT field, v AS raw_value, count(*) AS occurrences FROM v
WHERE v IS NOT NULL AND {loose_date("trim(v, ' ')")} IS NULL
GROUP BY ALL"""

CLUB_NAME_VARIANTS = """
WITH n AS (
  SELECT t.id AS club_id, t.name AS name FROM (SELECT unnest(teams) AS t FROM team_docs)
  UNION ALL SELECT e.team.id, e.team.name FROM (SELECT unnest(g."table") AS e
    FROM (SELECT unnest(standings) AS g FROM standing_docs))
  UNION ALL SELECT s.team.id, s.team.name FROM (SELECT unnest(scorers) AS s FROM scorer_docs))
SELECT club_id, count(DISTINCT name) AS n_variants, count(DISTINCT lower(replace(trim(name, ' '), 'İ', 'i̇')))
    AS n_normalized, list_sort(list(DISTINCT name)) AS variants
FROM n WHERE club_id IS NOT NULL AND name IS NOT NULL GROUP BY club_id"""

SCORER_SQUAD_RECONCILIATION = cte(bs=B_SCORERS_INDEXED) + """
SELECT competition_id, season_id, player_id, arg_max_null(club_id, ingestion_ts::VARCHAR || file_path) AS club_id,
  min(ingestion_ts) AS first_listed_at
FROM bs b
WHERE player_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM (SELECT competition_id, season.id AS season_id, unnest(t.squad).id AS pid
                 FROM (SELECT competition_id, season, unnest(teams) AS t FROM team_docs)) q
  WHERE q.competition_id = b.competition_id AND q.season_id = b.season_id AND q.pid = b.player_id)
GROUP BY competition_id, season_id, player_id"""

SCORER_CLUB_NAME_KEY = """
SELECT raw_name,
  replace(replace(regexp_replace(lower(replace(trim(raw_name, ' '), 'İ', 'i̇')), '\\s+fc$', ''), '&', ''), '-', '')
    AS name_key,
  count(DISTINCT club_id) AS clubs
FROM (SELECT s.team.name AS raw_name, s.team.id AS club_id FROM (SELECT unnest(scorers) AS s FROM scorer_docs))
WHERE raw_name IS NOT NULL GROUP BY raw_name"""

# ---------------------------------------------------------------- segmentation inputs

CLUB_FEATURES_BODY = f"""SELECT l.club_id, c.club_abbreviation,
  {ratio2('l.points', 'l.total_games_played')} AS points_per_game,
  {ratio2('l.goal_difference', 'l.total_games_played')} AS goals_difference_per_game,
  {ratio2('l.total_goals_scored', 'l.total_games_played')} AS goals_per_game,
  {ratio2('l.total_goals_conceded', 'l.total_games_played')} AS goals_conceded_per_game,
  {ratio2('l.won', 'l.total_games_played')} AS win_rate
FROM latest l JOIN d_clubs c ON l.club_id = c.club_id
WHERE l.total_games_played IS NOT NULL AND l.total_games_played <> 0"""

CLUB_FEATURES = cte(**FACTS, latest=CLUB_LATEST) + CLUB_FEATURES_BODY

_FEATURES = ["points_per_game", "goals_difference_per_game", "goals_per_game", "goals_conceded_per_game", "win_rate"]

STANDARDIZE_FEATURES = cte(**FACTS, latest=CLUB_LATEST, cf=CLUB_FEATURES_BODY) + "SELECT club_id, " + ", ".join(
    f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END "
    f"AS z_{f}" for f in _FEATURES) + " FROM cf"

TOP_CLUBS_BY_POINTS = cte(**FACTS, latest=CLUB_LATEST, cf=CLUB_FEATURES_BODY) + """
SELECT CAST(row_number() OVER (ORDER BY points_per_game DESC, win_rate DESC, club_id) AS INTEGER) AS rank,
  club_id, club_abbreviation, points_per_game, win_rate
FROM cf ORDER BY rank LIMIT 20"""

# ---------------------------------------------------------------- jobs

INGEST_MANIFEST = """
SELECT m.endpoint, m.folder, m.competition_id, m.enabled,
  CAST(CASE WHEN m.enabled THEN coalesce(f.n, 0) ELSE 0 END AS BIGINT) AS files_loaded
FROM landing_manifest m LEFT JOIN (
  SELECT 'teams' AS folder, competition_id, count(DISTINCT file_path) AS n FROM team_docs GROUP BY ALL
  UNION ALL SELECT 'standings', competition_id, count(DISTINCT file_path) FROM standing_docs GROUP BY ALL
  UNION ALL SELECT 'scorers', competition_id, count(DISTINCT file_path) FROM scorer_docs GROUP BY ALL) f
ON m.folder = f.folder AND m.competition_id = f.competition_id"""

_COUNTED = {
    "bronze_clubs": BRONZE_CLUBS, "bronze_managers": BRONZE_MANAGERS, "bronze_players": BRONZE_PLAYERS,
    "bronze_season": BRONZE_SEASON, "bronze_standings": BRONZE_STANDINGS, "bronze_scorers": BRONZE_SCORERS,
    "silver_clubs": SILVER_CLUBS, "silver_managers": SILVER_MANAGERS, "silver_players": SILVER_PLAYERS,
    "silver_season": SILVER_SEASON, "silver_standings": SILVER_STANDINGS, "silver_scorers": SILVER_SCORERS,
    "dim_clubs_scd1": DIM_CLUBS_SCD1, "dim_season_scd1": DIM_SEASON_SCD1, "dim_managers_scd2": DIM_MANAGERS_SCD2,
    "dim_players_scd2": DIM_PLAYERS_SCD2,
    "fact_standings": cte(**FACTS) + "SELECT * FROM f_standings",
    "fact_scorers": cte(**FACTS) + "SELECT * FROM f_scorers",
}

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in _COUNTED.items())

BRONZE_FILE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(DISTINCT file_path) FROM ({_COUNTED[name]})) AS distinct_files, "
    f"(SELECT count(*) FROM ({_COUNTED[name]})) AS bronze_rows"
    for name in ["bronze_clubs", "bronze_managers", "bronze_players", "bronze_season", "bronze_standings",
                 "bronze_scorers"])

STREAM_LATEST_STANDINGS = cte(**SILVER) + """
SELECT competition_id, club_id, season_id, file_path, ingestion_ts AS fetched_at, points, total_games_played,
  goal_difference
FROM s_standings QUALIFY row_number() OVER (PARTITION BY competition_id, club_id
                                            ORDER BY ingestion_ts DESC, file_path DESC) = 1"""

STREAM_SCORER_UPSERT = cte(**SILVER) + """
SELECT competition_id, season_id, player_id, club_id, ingestion_ts AS fetched_at, total_matches_played, goals,
  assists, penalties
FROM s_scorers QUALIFY row_number() OVER (PARTITION BY competition_id, season_id, player_id
                                          ORDER BY ingestion_ts DESC, file_path DESC) = 1"""

MATCHES = {
    "listed": """SELECT m.id AS match_id, competition_id, season.id AS season_id, m.matchday AS matchday,
        CASE WHEN regexp_full_match(m.utcDate, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')
          THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS kickoff_at,
        m.status AS status, m.homeTeam.id AS home_club_id, m.awayTeam.id AS away_club_id,
        m.score.fullTime.home AS home_goals, m.score.fullTime.away AS away_goals,
        file_path, fetched_at AS ingestion_ts, i
      FROM (SELECT *, unnest(matches) AS m, generate_subscripts(matches, 1) AS i FROM match_docs)""",
    "f_matches": """SELECT * EXCLUDE i FROM listed
      WHERE match_id IS NOT NULL AND home_club_id <> away_club_id
      QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingestion_ts DESC, file_path DESC, i) = 1""",
    "sides": """SELECT match_id, competition_id, season_id, kickoff_at, home_club_id AS club_id, home_goals AS scored,
        away_goals AS conceded FROM f_matches WHERE status = 'FINISHED' AND home_goals + away_goals IS NOT NULL
      UNION ALL SELECT match_id, competition_id, season_id, kickoff_at, away_club_id, away_goals, home_goals
        FROM f_matches WHERE status = 'FINISHED' AND home_goals + away_goals IS NOT NULL""",
    "res": """SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS pts FROM sides""",
}

FEED_GAPS = """
WITH wk AS (SELECT DISTINCT competition_id, 'teams' AS folder, CAST(date_trunc('week', fetched_at) AS DATE) AS week FROM team_docs
  UNION SELECT competition_id, 'standings', CAST(date_trunc('week', fetched_at) AS DATE) FROM standing_docs
  UNION SELECT competition_id, 'scorers', CAST(date_trunc('week', fetched_at) AS DATE) FROM scorer_docs),
due AS (SELECT m.competition_id, m.folder, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week
  FROM (SELECT DISTINCT competition_id, folder FROM landing_manifest WHERE enabled AND folder IN ('teams', 'standings', 'scorers')) m
  JOIN (SELECT competition_id, min(week) AS a, max(week) AS b FROM wk GROUP BY ALL) s ON m.competition_id = s.competition_id),
gone AS (SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY competition_id, folder ORDER BY week) AS INTEGER) AS run
  FROM (SELECT * FROM due EXCEPT SELECT competition_id, folder, week FROM wk))
SELECT competition_id, folder, min(week) AS gap_start, max(week) AS gap_end, count(*) AS weeks_missing
FROM gone GROUP BY competition_id, folder, run"""

FACT_MATCHES = cte(**MATCHES) + "SELECT * FROM f_matches"

CLUB_HEAD_TO_HEAD = cte(**MATCHES) + """
SELECT a.competition_id, a.club_id AS club_a_id, b.club_id AS club_b_id, count(*) AS matches,
  count(*) FILTER (a.pts = 3) AS wins_a, count(*) FILTER (a.pts = 1) AS draws, count(*) FILTER (b.pts = 3) AS wins_b,
  CAST(sum(a.pts) AS BIGINT) AS points_a, CAST(sum(b.pts) AS BIGINT) AS points_b,
  CAST(sum(a.scored) AS BIGINT) AS goals_a, CAST(sum(b.scored) AS BIGINT) AS goals_b
FROM res a JOIN res b ON a.match_id = b.match_id AND a.club_id < b.club_id GROUP BY ALL"""

CLUB_MATCH_FORM = cte(**MATCHES) + """
SELECT match_id, club_id, competition_id, season_id, kickoff_at, count(*) OVER w AS matches_in_window,
  CAST(sum(pts) OVER w AS BIGINT) AS points_in_window, CAST(sum(scored) OVER w AS BIGINT) AS goals_scored,
  CAST(sum(conceded) OVER w AS BIGINT) AS goals_conceded
FROM res WHERE kickoff_at IS NOT NULL WINDOW w AS (PARTITION BY club_id, competition_id, season_id
  ORDER BY kickoff_at, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

RECONCILE_STANDINGS_WITH_MATCHES = cte(**SILVER, **MATCHES) + """,
latest AS (SELECT * FROM s_standings WHERE season_id IS NOT NULL
           QUALIFY rank() OVER (PARTITION BY season_id ORDER BY ingestion_ts DESC, file_path DESC) = 1)
SELECT t.season_id, t.club_id, t.competition_id, t.total_games_played AS table_games, count(r.pts) AS match_games,
  t.points AS table_points, CAST(coalesce(sum(r.pts), 0) AS BIGINT) AS match_points,
  t.total_games_played - count(r.pts) AS games_difference,
  CAST(t.points - coalesce(sum(r.pts), 0) AS BIGINT) AS points_difference,
  CAST(t.total_goals_scored - coalesce(sum(r.scored), 0) AS BIGINT) AS goals_scored_difference,
  CAST(t.total_goals_conceded - coalesce(sum(r.conceded), 0) AS BIGINT) AS goals_conceded_difference
FROM latest t LEFT JOIN res r ON r.season_id = t.season_id AND r.club_id = t.club_id AND r.kickoff_at < t.ingestion_ts
GROUP BY t.season_id, t.club_id, t.competition_id, t.total_games_played, t.points, t.total_goals_scored, t.total_goals_conceded"""

QUERIES = {
    "bronze_clubs": BRONZE_CLUBS,
    "bronze_managers": BRONZE_MANAGERS,
    "bronze_players": BRONZE_PLAYERS,
    "bronze_season": BRONZE_SEASON,
    "bronze_standings": BRONZE_STANDINGS,
    "bronze_scorers": BRONZE_SCORERS,
    "silver_clubs": SILVER_CLUBS,
    "silver_managers": SILVER_MANAGERS,
    "silver_players": SILVER_PLAYERS,
    "silver_season": SILVER_SEASON,
    "silver_standings": SILVER_STANDINGS,
    "silver_scorers": SILVER_SCORERS,
    "dim_clubs_scd1": DIM_CLUBS_SCD1,
    "dim_season_scd1": DIM_SEASON_SCD1,
    "dim_players_scd2": DIM_PLAYERS_SCD2,
    "dim_managers_scd2": DIM_MANAGERS_SCD2,
    "cluster_dim_players": DIM_PLAYERS_SCD2,
    "apply_attribute_overrides": DIM_CLUBS_SCD1,
    "player_version_history": PLAYER_VERSION_HISTORY,
    "standing_movement": STANDING_MOVEMENT,
    "scoring_intensity": SCORING_INTENSITY,
    "player_consistency": PLAYER_CONSISTENCY,
    "manager_win_trend": MANAGER_WIN_TREND,
    "season_final_table": SEASON_FINAL_TABLE,
    "league_table_as_of": LEAGUE_TABLE_AS_OF,
    "points_gap_to_leader": POINTS_GAP_TO_LEADER,
    "club_form_28_days": CLUB_FORM_28_DAYS,
    "scorer_leaderboard": SCORER_LEADERBOARD,
    "goals_by_section": GOALS_BY_SECTION,
    "manager_changes": MANAGER_CHANGES,
    "stream_manager_changes": MANAGER_CHANGES,
    "manager_spell_record": MANAGER_SPELL_RECORD,
    "player_transfers": PLAYER_TRANSFERS,
    "squad_profile": SQUAD_PROFILE,
    "squad_roster_outer": SQUAD_ROSTER_OUTER,
    "competition_summary": COMPETITION_SUMMARY,
    "first_seen_players": FIRST_SEEN_PLAYERS,
    "changed_players_between_fetches": CHANGED_PLAYERS_BETWEEN_FETCHES,
    "landing_inventory": LANDING_INVENTORY,
    "late_landing_report": LATE_LANDING_REPORT,
    "feed_gaps": FEED_GAPS,
    "fact_matches": FACT_MATCHES,
    "club_head_to_head": CLUB_HEAD_TO_HEAD,
    "club_match_form": CLUB_MATCH_FORM,
    "reconcile_standings_with_matches": RECONCILE_STANDINGS_WITH_MATCHES,
    "validate_standings": VALIDATE_STANDINGS,
    "reject_null_keys": REJECT_NULL_KEYS,
    "invalid_dates_report": INVALID_DATES_REPORT,
    "club_name_variants": CLUB_NAME_VARIANTS,
    "scorer_squad_reconciliation": SCORER_SQUAD_RECONCILIATION,
    "scorer_club_name_key": SCORER_CLUB_NAME_KEY,
    "ingest_manifest": INGEST_MANIFEST,
    "weekly_batch_run": TABLE_ROW_COUNTS,
    "incremental_refresh": TABLE_ROW_COUNTS,
    "stream_raw_to_bronze": BRONZE_FILE_COUNTS,
    "stream_latest_standings": STREAM_LATEST_STANDINGS,
    "stream_scorer_upsert": STREAM_SCORER_UPSERT,
}
