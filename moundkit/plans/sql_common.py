"""SQL fragments shared by the reference SQL of several queries."""

from moundkit.functions.descriptions import DESCRIPTION_CLASSES


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# CASE expression mapping play_description to its result class.
DESCRIPTION_CASE_SQL = (
    "CASE play_description "
    + " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in DESCRIPTION_CLASSES.items())
    + " ELSE play_description END"
)

# The mapped raw descriptions as a SQL list.
DESCRIPTION_LIST_SQL = ", ".join(_quote(k) for k in DESCRIPTION_CLASSES)

# Every pitch row with all of its columns plus the two run-value lookups.
LABELLED_PITCHES_SQL = f"""
SELECT p.* EXCLUDE (std),
       e.delta_run_exp AS delta_run_exp, d.delta_run_exp AS delta_run_exp_des,
       coalesce(e.delta_run_exp, d.delta_run_exp) AS target
FROM (SELECT *, {DESCRIPTION_CASE_SQL} AS std FROM pitches) p
LEFT JOIN run_values e ON p.event_type = e.event AND p.balls = e.balls AND p.strikes = e.strikes
LEFT JOIN run_values d ON p.std = d.event AND p.balls = d.balls AND p.strikes = d.strikes
"""


def fastball_features_sql(source: str) -> str:
    """Reference SQL of the fastball features over the rows of ``source``."""
    return f"""
WITH m AS (
  SELECT * EXCLUDE (ax, x0), substr(game_date, 1, 4) AS ytext,
         CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END AS ax,
         CASE WHEN pitcher_hand = 'L' THEN x0 ELSE -x0 END AS x0
  FROM ({source})
),
prof AS (
  SELECT pitcher_id, ytext, pitch_type, count(*) AS cnt, avg(start_speed) AS sp, avg(az) AS vz, avg(ax) AS hx
  FROM m WHERE pitch_type IN ('SI', 'FF', 'FC') GROUP BY pitcher_id, ytext, pitch_type
),
prim AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pitcher_id, ytext ORDER BY cnt DESC, sp DESC NULLS LAST, pitch_type) AS rn
    FROM prof) WHERE rn = 1
),
fb AS (SELECT pitcher_id, max(start_speed) AS ms, max(az) AS mz, max(ax) AS mx FROM m GROUP BY pitcher_id)
SELECT m.*, TRY_CAST(m.ytext AS INTEGER) AS year, prim.pitch_type AS fastball_type, prim.cnt AS fastball_count,
       coalesce(prim.sp, fb.ms) AS avg_fastball_speed, coalesce(prim.vz, fb.mz) AS avg_fastball_az,
       coalesce(prim.hx, fb.mx) AS avg_fastball_ax,
       m.start_speed - coalesce(prim.sp, fb.ms) AS speed_diff,
       m.az - coalesce(prim.vz, fb.mz) AS az_diff,
       abs(m.ax - coalesce(prim.hx, fb.mx)) AS ax_diff
FROM m
LEFT JOIN prim ON m.pitcher_id = prim.pitcher_id AND m.ytext = prim.ytext
LEFT JOIN fb ON m.pitcher_id IS NOT DISTINCT FROM fb.pitcher_id
"""


def missing_sql(column: str) -> str:
    """SQL test for a null or NaN double.

    Written as a text comparison because some engines prune Parquet row
    groups by min/max statistics that leave NaN out, which drops NaN rows
    from a plain ``isnan`` filter.
    """
    return f"({column} IS NULL OR CAST({column} AS VARCHAR) IN ('nan', '-nan', 'NaN'))"
