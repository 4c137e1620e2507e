"""Declared schemas.  Inputs are read with these instead of inferring types."""

from pyspark.sql import types as T

PITCH_SCHEMA = T.StructType([
    T.StructField("pitch_id", T.LongType()),
    T.StructField("game_pk", T.LongType()),
    T.StructField("game_date", T.StringType()),
    T.StructField("pitcher_id", T.LongType()),
    T.StructField("batter_id", T.LongType()),
    T.StructField("pitcher_hand", T.StringType()),
    T.StructField("pitch_type", T.StringType()),
    T.StructField("start_speed", T.DoubleType()),
    T.StructField("spin_rate", T.DoubleType()),
    T.StructField("extension", T.DoubleType()),
    T.StructField("ax", T.DoubleType()),
    T.StructField("az", T.DoubleType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("z0", T.DoubleType()),
    T.StructField("vx0", T.DoubleType()),
    T.StructField("vy0", T.DoubleType()),
    T.StructField("vz0", T.DoubleType()),
    T.StructField("balls", T.IntegerType()),
    T.StructField("strikes", T.IntegerType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("at_bat_number", T.IntegerType()),
    T.StructField("pitch_number", T.IntegerType()),
    T.StructField("play_description", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("des", T.StringType()),
])

RUN_VALUE_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("balls", T.IntegerType()),
    T.StructField("strikes", T.IntegerType()),
    T.StructField("delta_run_exp", T.DoubleType()),
])

SCHEDULE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Body of a schedule response.  Each game stays raw JSON text so that every
# field of it, known or not, is carried through unchanged.
SCHEDULE_BODY_SCHEMA = T.StructType([
    T.StructField("totalGames", T.IntegerType()),
    T.StructField("dates", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("totalGames", T.IntegerType()),
        T.StructField("games", T.ArrayType(T.StringType())),
    ]))),
])

# Held-out predictions as each weekly model run stores them, with the features it saw.
WEEKLY_PREDICTION_SCHEMA = T.StructType([
    T.StructField("execution_date", T.StringType()),
    T.StructField("pitch_id", T.LongType()),
    *(T.StructField(name, T.DoubleType()) for name in (
        "speed_diff", "az_diff", "ax_diff", "start_speed", "x0", "z0", "ax", "az", "vx0", "vy0", "vz0", "target", "prediction")),
])

# Messages of the game topic, as a Kafka source yields them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def _team_side(with_result: bool) -> T.StructType:
    fields = []
    if with_result:
        fields += [T.StructField("isWinner", T.BooleanType()), T.StructField("score", T.IntegerType())]
    fields.append(T.StructField("team", T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ])))
    return T.StructType(fields)


# The fixed game schema every topic message is parsed with; other fields of
# the message are ignored.
GAME_SCHEMA = T.StructType([
    T.StructField("gamePk", T.IntegerType()),
    T.StructField("gameDate", T.StringType()),
    T.StructField("teams", T.StructType([
        T.StructField("away", _team_side(False)),
        T.StructField("home", _team_side(False)),
    ])),
])

# Wider parse used for game state: status, dates, season and results.
GAME_STATE_SCHEMA = T.StructType([
    T.StructField("gamePk", T.IntegerType()),
    T.StructField("gameDate", T.StringType()),
    T.StructField("officialDate", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("status", T.StructType([T.StructField("detailedState", T.StringType())])),
    T.StructField("teams", T.StructType([
        T.StructField("away", _team_side(True)),
        T.StructField("home", _team_side(True)),
    ])),
])
