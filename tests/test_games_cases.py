"""Hand-built schedule responses and topic messages with the awkward shapes."""

import datetime as dt
import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from moundkit.operators import schedule as sch
from moundkit.schemas import SCHEDULE_RESPONSE_SCHEMA, TOPIC_SCHEMA

# Invented games for the tests.
GAME_A = {"gamePk": 11, "gameDate": "2024-02-27T23:05:00Z", "officialDate": "2024-02-27", "extra": {"x": [1, 2]},
          "status": {"detailedState": "Final"}, "season": "2024",
          "teams": {"away": {"isWinner": False, "team": {"id": 1, "name": "Zürich Owls"}},
                    "home": {"isWinner": True, "team": {"id": 2, "name": "Ñandú Hawks"}}}}
GAME_B = {"gamePk": 12, "gameDate": "2024-03-04T01:00:00Z", "officialDate": "2024-03-03",
          "status": {"detailedState": "Postponed"}}


def _responses(spark, rows):
    ts = dt.datetime(2024, 3, 4, 1, 0, 0)
    full = [(i, ed, "2024-02-26", "2024-03-03", 1, ts + dt.timedelta(minutes=i), code, body)
            for i, (ed, code, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEDULE_RESPONSE_SCHEMA)


def _body(*dates):
    return json.dumps({"dates": list(dates)}, ensure_ascii=False)


def test_scan_and_explode_awkward_bodies(spark):
    # Responses made up for the test, including a 503 and a cut-off body.
    good = _body({"date": "2024-02-27", "games": [GAME_A]}, {"date": "2024-03-03", "games": [GAME_B]}, {},
                 {"date": "2024-03-01", "games": None})
    df = _responses(spark, [
        ("2024-03-04", 200, good),
        ("2024-03-04", 503, good),
        ("2024-03-04", 200, good[:40]),
        ("2024-03-04", 200, "{}"),
        ("2024-03-04", 200, '{"dates": []}'),
        ("2024-03-04", 200, '{"dates": [{}]}'),
    ])
    parsed = sch.parse_responses(df)
    scan = {r.response_id: (r.valid, r.n_dates, r.n_games) for r in sch.scan_summary(parsed).collect()}
    assert scan == {1: (True, 4, 2), 2: (False, None, None), 3: (False, None, None),
                    4: (True, 0, 0), 5: (True, 0, 0), 6: (True, 1, 0)}
    games = sch.explode_games(parsed).collect()
    assert [(g.response_id, g.schedule_date, g.game_pk) for g in games] == [(1, "2024-02-27", 11), (1, "2024-03-03", 12)]
    # the whole game object is kept, unknown fields and non-ASCII text included
    assert json.loads(games[0].game_json) == GAME_A


def test_week_and_ingest_pick_latest_usable_response(spark):
    # Responses made up for the test: a usable one, a cut-off retry and a 503.
    week = _body({"date": "2024-02-25", "games": [GAME_B]}, {"date": "2024-02-27", "games": [GAME_A]})
    df = _responses(spark, [("2024-03-04", 200, week), ("2024-03-04", 200, week[:30]), ("2024-03-04", 503, "{}")])
    runs = spark.createDataFrame([("2024-03-04",), ("2024-03-11",)], "execution_date string")
    rows = sch.ingest_rows(df, runs)
    # the first response is the only usable one; the 2024-02-25 entry is outside the week
    assert [(r.execution_date, r.game_pk, r.schedule_date) for r in rows.collect()] == [("2024-03-04", 11, "2024-02-27")]
    counts = {r.execution_date: (r.start_date, r.end_date, r.game_count) for r in sch.game_count_per_run(rows, runs).collect()}
    assert counts == {"2024-03-04": ("2024-02-26", "2024-03-03", 1), "2024-03-11": ("2024-03-04", "2024-03-10", 0)}


def test_week_bounds_for_non_monday_and_bad_dates(spark):
    df = _responses(spark, [("2024-01-01", 200, "{}"), ("2024-03-06", 200, "{}"), ("03/04/2024", 200, "{}")])
    got = {r.execution_date: (r.week_start, r.week_end, r.is_monday) for r in sch.week_bounds(df).collect()}
    assert got == {"2024-01-01": ("2023-12-25", "2023-12-31", True), "2024-03-06": ("2024-02-28", "2024-03-05", False),
                   "03/04/2024": (None, None, False)}


def _messages(spark, values):
    ts = dt.datetime(2024, 3, 5, 12, 0, 0)
    rows = [("weekly_game_data", 0, i, ts + dt.timedelta(seconds=i), 0, None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_encoded_values_decode_to_the_same_object(spark, sf_dir):
    from moundkit.sources.tables import read_table
    parsed = sch.parse_responses(read_table(spark, sf_dir, "schedule_responses"))
    games = sch.explode_games(parsed)

    def canonical(text):
        return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)

    encoded = sorted(canonical(bytes(r.value).decode("utf-8")) for r in sch.encode_games(games).collect())
    assert encoded == sorted(canonical(r.game_json) for r in games.collect())


_game_strategy = st.fixed_dictionaries({"gamePk": st.one_of(st.integers(1, 3_000_000_000), st.just("x"), st.none()),
                               "officialDate": st.sampled_from(["2024-03-01", "2024-03-02"])})
_date_strategy = st.one_of(
    st.just({}),
    st.fixed_dictionaries({"date": st.sampled_from(["2024-03-01", "2024-03-02", "03/02/2024"])},
                          optional={"games": st.one_of(st.none(), st.lists(_game_strategy, max_size=3))}))
_body_strategy = st.one_of(
    st.just("{}"), st.just("[]"), st.just("{bad"), st.just('{"dates": null}'),
    st.builds(lambda ds: json.dumps({"totalGames": 1, "dates": ds}), st.lists(_date_strategy, max_size=4)),
    st.builds(lambda ds: json.dumps({"dates": ds})[:25], st.lists(_date_strategy, min_size=1, max_size=2)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.tuples(st.sampled_from([200, 200, 503]), _body_strategy), min_size=1, max_size=6))
def test_schedule_queries_equal_reference_sql_on_generated_bodies(spark, bodies):
    # Schedule responses generated for the test, many of them deliberately malformed.
    import tempfile

    import duckdb

    from moundkit.plans import games_sql as S
    from tests.conftest import assert_same_rows, rows_of, sql_rows
    df = _responses(spark, [("2024-03-04", code, body) for code, body in bodies])
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "schedule_responses.parquet")
    df.write.parquet(path)
    landed = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE schedule_responses AS SELECT * FROM read_parquet('{path}/*.parquet')")
    parsed = sch.parse_responses(landed)
    scan = sch.scan_summary(parsed)
    assert_same_rows(rows_of(scan), sql_rows(con, S.SCHEDULE_SCAN_SQL, scan.columns))
    games = sch.explode_games(parsed).select("response_id", "schedule_date", "game_pk", "game_json")
    got = [(r[0], r[1], r[2], json.loads(r[3])) for r in rows_of(games)]
    want = [(r[0], r[1], r[2], json.loads(r[3])) for r in sql_rows(con, S.EXPLODE_SCHEDULE_SQL, games.columns)]
    key = lambda r: (r[0], str(r[1]), str(r[2]), json.dumps(r[3], sort_keys=True))
    assert sorted(got, key=key) == sorted(want, key=key)
