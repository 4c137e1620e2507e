"""Schedule and game-topic queries against their reference SQL in DuckDB."""

import pytest

from moundkit.plans import games as G
from moundkit.plans import games_sql as S
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    ("schedule_scan", G.schedule_scan, S.SCHEDULE_SCAN_SQL),
    ("explode_schedule", G.explode_schedule, S.EXPLODE_SCHEDULE_SQL),
    ("games_in_week", G.games_in_week, S.GAMES_IN_WEEK_SQL),
    ("week_bounds", G.week_bounds, S.WEEK_BOUNDS_SQL),
    ("weekly_game_ingest", G.weekly_game_ingest, S.WEEKLY_GAME_INGEST_SQL),
    ("weekly_game_catchup", G.weekly_game_catchup, S.WEEKLY_GAME_CATCHUP_SQL),
    ("weekly_game_count", G.weekly_game_count, S.WEEKLY_GAME_COUNT_SQL),
    ("encode_games", G.encode_games, S.ENCODE_GAMES_SQL),
    ("game_postponements", G.game_postponements, S.GAME_POSTPONEMENTS_SQL),
    ("game_message_quarantine", G.game_message_quarantine, S.GAME_MESSAGE_QUARANTINE_SQL),
    ("game_table_upsert", G.game_table_upsert, S.GAME_TABLE_UPSERT_SQL),
    ("duplicate_game_messages", G.duplicate_game_messages, S.DUPLICATE_GAME_MESSAGES_SQL),
    ("schedule_topic_reconcile", G.schedule_topic_reconcile, S.SCHEDULE_TOPIC_RECONCILE_SQL),
    ("schedule_to_games_table", G.schedule_to_games_table, S.SCHEDULE_TO_GAMES_TABLE_SQL),
    ("team_season_record", G.team_season_record, S.TEAM_SEASON_RECORD_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = query(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), sql, df.columns))
