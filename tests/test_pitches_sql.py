"""Pitch labelling and feature queries against their reference SQL in DuckDB."""

import pytest

from moundkit.functions.descriptions import tidy_description
from moundkit.operators.cleaning import write_clean_store
from moundkit.plans import pitches as P
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    ("pitch_labels", P.pitch_labels, P.PITCH_LABELS_SQL),
    ("label_source_counts", P.label_source_counts, P.LABEL_SOURCE_COUNTS_SQL),
    ("unlabelled_pitches_report", P.unlabelled_pitches_report, P.UNLABELLED_PITCHES_REPORT_SQL),
    ("run_value_key_check", P.run_value_key_check, P.RUN_VALUE_KEY_CHECK_SQL),
    ("standardize_description", P.standardize_description, P.STANDARDIZE_DESCRIPTION_SQL),
    ("description_sql_function", P.description_sql_function, P.DESCRIPTION_SQL_FUNCTION_SQL),
    ("pitch_dedup", P.pitch_dedup, P.PITCH_DEDUP_SQL),
    ("pitch_quarantine", P.pitch_quarantine, P.PITCH_QUARANTINE_SQL),
    ("clean_pitch_store", P.clean_pitch_store, P.CLEAN_PITCH_STORE_SQL),
    ("mirrored_pitches", P.mirrored_pitches, P.MIRRORED_PITCHES_SQL),
    ("fastball_profile", P.fastball_profile, P.FASTBALL_PROFILE_SQL),
    ("primary_fastball", P.primary_fastball, P.PRIMARY_FASTBALL_SQL),
    ("pitcher_fallback_baseline", P.pitcher_fallback_baseline, P.PITCHER_FALLBACK_BASELINE_SQL),
    ("pitch_features", P.pitch_features, P.PITCH_FEATURES_SQL),
    ("fastball_differentials", P.fastball_differentials, P.FASTBALL_DIFFERENTIALS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = query(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), sql, df.columns))


def test_cleaning_the_clean_store_repairs_nothing(spark, odd_dir, scratch):
    store = P.clean_pitch_store(spark, odd_dir)
    assert store.count() == P.pitch_dedup(spark, odd_dir).count() and store.where("repaired").count() > 0
    again = write_clean_store(store.drop("season", "repaired"), f"{scratch}/again")
    assert (again.dates, again.texts) == (0, 0)


def test_result_texts_are_tidied_only_when_certain(spark):
    # Made-up variants of result texts.
    texts = {"ball": "Ball", " FOUL\u00a0 tip\u3000": "Foul Tip", "In play,\u2003out(s)": "In play, out(s)", "Inplay, out(s)": "Inplay, out(s)",
             "Automatic Ball": "Automatic Ball", " x ": " x ", "": "", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tidy_description("t").alias("new")).collect()
    assert {r["t"]: r["new"] for r in rows} == texts
