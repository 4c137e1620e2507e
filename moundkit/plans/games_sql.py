"""Reference SQL (DuckDB dialect) for the schedule and game-topic queries.

Kept beside the query code; the tests run it over the same tables and compare.
"""


def _int32(doc: str, path: str) -> str:
    """A JSON member as INTEGER when it is a 32-bit integer, else NULL."""
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS INTEGER) END)")


def _array(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN CAST(json_extract({doc}, '{path}') AS JSON[]) END)"


DATE_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _strict_date(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {DATE_TEXT}) THEN TRY_CAST({col} AS DATE) END)"


RESPONSES_SQL = """
SELECT *, coalesce(status_code = 200 AND doc IS NOT NULL AND json_type(doc) = 'OBJECT', false) AS valid
FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM schedule_responses)
"""

SCHEDULE_GAMES_SQL = f"""
SELECT response_id, execution_date, fetched_at, schedule_date, day, turn,
       {_int32('game_json', '$.gamePk')} AS game_pk, CAST(game_json AS VARCHAR) AS game_json
FROM (
  SELECT response_id, execution_date, fetched_at, json_extract_string(d, '$.date') AS schedule_date, day,
         unnest({_array('d', '$.games')}) AS game_json, generate_subscripts({_array('d', '$.games')}, 1) AS turn
  FROM (SELECT response_id, execution_date, fetched_at, unnest({_array('doc', '$.dates')}) AS d,
               generate_subscripts({_array('doc', '$.dates')}, 1) AS day
        FROM ({RESPONSES_SQL}) WHERE valid))
"""

SCHEDULE_SCAN_SQL = f"""
SELECT r.response_id, r.execution_date, r.valid,
       CASE WHEN r.valid THEN CAST(coalesce(len({_array('r.doc', '$.dates')}), 0) AS INTEGER) END AS n_dates,
       CASE WHEN r.valid THEN CAST(coalesce(g.n, 0) AS INTEGER) END AS n_games
FROM ({RESPONSES_SQL}) r
LEFT JOIN (SELECT response_id, count(*) AS n FROM ({SCHEDULE_GAMES_SQL}) GROUP BY response_id) g
  ON r.response_id = g.response_id
"""

EXPLODE_SCHEDULE_SQL = f"SELECT response_id, schedule_date, game_pk, game_json FROM ({SCHEDULE_GAMES_SQL})"

LATEST_RUN_SQL = f"SELECT max({_strict_date('execution_date')}) AS d FROM ({RESPONSES_SQL}) WHERE valid"

GAMES_IN_WEEK_SQL = f"""
SELECT response_id, schedule_date, game_pk, game_json FROM ({SCHEDULE_GAMES_SQL}), ({LATEST_RUN_SQL}) run
WHERE {_strict_date('schedule_date')} BETWEEN run.d - 7 AND run.d - 1
"""

WEEK_BOUNDS_SQL = f"""
SELECT execution_date, start_date, end_date,
       strftime({_strict_date('execution_date')} - 7, '%Y-%m-%d') AS week_start,
       strftime({_strict_date('execution_date')} - 1, '%Y-%m-%d') AS week_end,
       coalesce(isodow({_strict_date('execution_date')}) = 1, false) AS is_monday,
       coalesce(strftime({_strict_date('execution_date')} - 7, '%Y-%m-%d') = start_date
                AND strftime({_strict_date('execution_date')} - 1, '%Y-%m-%d') = end_date, false) AS matches
FROM (SELECT DISTINCT execution_date, start_date, end_date FROM schedule_responses)
"""

LATEST_USABLE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY execution_date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({RESPONSES_SQL}) WHERE valid) WHERE rn = 1
"""


def _ingest_sql(runs: str) -> str:
    """Games published by each run listed in ``runs`` (a query yielding ``execution_date`` text)."""
    return f"""
SELECT g.execution_date, g.game_pk, g.schedule_date, g.game_json AS value, g.day, g.turn
FROM ({SCHEDULE_GAMES_SQL}) g
JOIN (SELECT response_id FROM ({LATEST_USABLE_SQL})) pick ON g.response_id = pick.response_id
JOIN ({runs}) runs ON g.execution_date = runs.execution_date
WHERE {_strict_date('g.schedule_date')} BETWEEN {_strict_date('g.execution_date')} - 7
      AND {_strict_date('g.execution_date')} - 1
"""


def _mondays_sql(lo: str, hi: str) -> str:
    return f"""
SELECT strftime(CAST(m AS DATE), '%Y-%m-%d') AS execution_date FROM (
  SELECT unnest(generate_series(CAST(lo + CAST((8 - isodow(lo)) % 7 AS INTEGER) AS TIMESTAMP),
                                CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS m
  FROM (SELECT {lo} AS lo, {hi} AS hi FROM (SELECT min({_strict_date('execution_date')}) AS lo_d,
        max({_strict_date('execution_date')}) AS hi_d FROM schedule_responses)))
"""


WEEKLY_GAME_INGEST_SQL = f"""
SELECT game_pk, schedule_date, value FROM ({_ingest_sql(f"SELECT strftime(d, '%Y-%m-%d') AS execution_date FROM ({LATEST_RUN_SQL})")})
"""

WEEKLY_GAME_CATCHUP_SQL = f"""
SELECT execution_date, game_pk, schedule_date, value
FROM ({_ingest_sql(_mondays_sql("DATE '2022-05-02'", 'hi_d'))})
"""

WEEKLY_GAME_COUNT_SQL = f"""
SELECT runs.execution_date,
       strftime(CAST(runs.execution_date AS DATE) - 7, '%Y-%m-%d') AS start_date,
       strftime(CAST(runs.execution_date AS DATE) - 1, '%Y-%m-%d') AS end_date,
       coalesce(c.n, 0) AS game_count
FROM ({_mondays_sql('lo_d', 'hi_d')}) runs
LEFT JOIN (SELECT execution_date, count(*) AS n FROM ({_ingest_sql(_mondays_sql('lo_d', 'hi_d'))}) GROUP BY 1) c
  ON runs.execution_date = c.execution_date
"""

ENCODE_GAMES_SQL = f"SELECT response_id, game_pk, encode(game_json) AS value FROM ({SCHEDULE_GAMES_SQL})"

GAME_POSTPONEMENTS_SQL = f"""
SELECT game_pk,
       min(official_date) FILTER (WHERE state = 'Postponed') AS postponed_date,
       max(official_date) FILTER (WHERE state = 'Final') AS replay_date,
       count(*) FILTER (WHERE state = 'Final') AS replay_count
FROM (SELECT game_pk, json_extract_string(game_json, '$.status.detailedState') AS state,
             json_extract_string(game_json, '$.officialDate') AS official_date
      FROM ({SCHEDULE_GAMES_SQL}) WHERE game_pk IS NOT NULL)
GROUP BY game_pk HAVING count(*) FILTER (WHERE state = 'Postponed') > 0
"""

MESSAGES_SQL = f"""
SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
    WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
    WHEN {_int32('doc', '$.gamePk')} IS NULL THEN 'bad_game_pk'
  END AS reason,
  {_int32('doc', '$.gamePk')} AS pk
FROM (SELECT *, CASE WHEN coalesce(json_valid(TRY(decode(value))), false) THEN TRY(decode(value)) END AS doc
      FROM game_messages)
"""

GAME_MESSAGE_QUARANTINE_SQL = f"""SELECT "partition", "offset", reason FROM ({MESSAGES_SQL}) WHERE reason IS NOT NULL"""

LATEST_GAME_MESSAGES_SQL = f"""
SELECT pk AS game_pk, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY pk ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({MESSAGES_SQL}) WHERE reason IS NULL) WHERE rn = 1
"""

GAME_TABLE_UPSERT_SQL = f"""
SELECT game_pk, json_extract_string(doc, '$.gameDate') AS game_date,
       json_extract_string(doc, '$.officialDate') AS official_date,
       json_extract_string(doc, '$.status.detailedState') AS status,
       {_int32('doc', '$.teams.home.team.id')} AS home_team_id,
       {_int32('doc', '$.teams.away.team.id')} AS away_team_id,
       json_extract_string(doc, '$.teams.home.team.name') AS home_team_name,
       json_extract_string(doc, '$.teams.away.team.name') AS away_team_name
FROM ({LATEST_GAME_MESSAGES_SQL})
"""

DUPLICATE_GAME_MESSAGES_SQL = f"""
SELECT decode(value) AS value, CASE WHEN any_value(reason) IS NULL THEN any_value(pk) END AS game_pk,
       count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ({MESSAGES_SQL}) WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

SCHEDULE_TOPIC_RECONCILE_SQL = f"""
SELECT coalesce(s.game_pk, t.game_pk) AS game_pk, coalesce(s.n, 0) AS response_entries, coalesce(t.n, 0) AS topic_messages
FROM (SELECT game_pk, count(*) AS n FROM ({SCHEDULE_GAMES_SQL}) WHERE game_pk IS NOT NULL GROUP BY 1) s
FULL JOIN (SELECT pk AS game_pk, count(*) AS n FROM ({MESSAGES_SQL}) WHERE reason IS NULL GROUP BY 1) t
  ON s.game_pk = t.game_pk
"""

TEAM_SEASON_RECORD_SQL = f"""
WITH games AS (
  SELECT game_pk, doc FROM ({LATEST_GAME_MESSAGES_SQL})
  WHERE json_extract_string(doc, '$.status.detailedState') = 'Final'),
sides AS (
  SELECT game_pk, json_extract_string(doc, '$.season') AS season, json_extract_string(doc, '$.gameDate') AS game_date,
         {_int32('doc', '$.teams.home.team.id')} AS team_id, json_extract_string(doc, '$.teams.home.team.name') AS team_name,
         coalesce(TRY_CAST(json_extract(doc, '$.teams.home.isWinner') AS BOOLEAN), false) AS won FROM games
  UNION ALL
  SELECT game_pk, json_extract_string(doc, '$.season'), json_extract_string(doc, '$.gameDate'),
         {_int32('doc', '$.teams.away.team.id')}, json_extract_string(doc, '$.teams.away.team.name'),
         coalesce(TRY_CAST(json_extract(doc, '$.teams.away.isWinner') AS BOOLEAN), false) FROM games)
SELECT team_id, season, arg_max(team_name, game_date || ' ' || lpad(CAST(game_pk AS VARCHAR), 12, '0')) AS team_name,
       count(*) AS games, count(*) FILTER (WHERE won) AS wins, count(*) - count(*) FILTER (WHERE won) AS losses
FROM sides WHERE team_id IS NOT NULL GROUP BY team_id, season
"""

WEEKLY_GAME_COUNT_STREAM_SQL = f"""
SELECT strftime(d + CAST(8 - isodow(d) AS INTEGER), '%Y-%m-%d') AS execution_date, count(DISTINCT pk) AS games
FROM (SELECT pk, {_strict_date("substr(json_extract_string(doc, '$.gameDate'), 1, 10)")} AS d
      FROM ({MESSAGES_SQL}) WHERE reason IS NULL)
WHERE d IS NOT NULL GROUP BY 1
"""

GAME_MESSAGE_DEDUP_STREAM_SQL = """
SELECT decode(value) AS value, "partition", "offset", "timestamp" AS first_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM game_messages WHERE value IS NOT NULL AND octet_length(value) > 0) WHERE rn = 1
"""

SCHEDULE_TO_GAMES_TABLE_SQL = f"""
SELECT game_pk, execution_date, messages, json_extract_string(value, '$.gameDate') AS game_date,
       json_extract_string(value, '$.officialDate') AS official_date, json_extract_string(value, '$.status.detailedState') AS status,
       {_int32('value', '$.teams.home.team.id')} AS home_team_id, {_int32('value', '$.teams.away.team.id')} AS away_team_id,
       json_extract_string(value, '$.teams.home.team.name') AS home_team_name,
       json_extract_string(value, '$.teams.away.team.name') AS away_team_name
FROM (SELECT *, count(*) OVER (PARTITION BY game_pk) AS messages,
             row_number() OVER (PARTITION BY game_pk ORDER BY execution_date DESC, day DESC, turn DESC) AS rn
      FROM ({_ingest_sql(f"SELECT DISTINCT execution_date FROM schedule_responses WHERE {_strict_date('execution_date')} IS NOT NULL")})
      WHERE game_pk IS NOT NULL) WHERE rn = 1
"""
