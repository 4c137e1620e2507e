"""Mapping of raw pitch-result descriptions to run-value result classes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Raw play descriptions (exact text) and the run-value result class of each.
DESCRIPTION_CLASSES = {
    "Ball": "ball",
    "In play, run(s)": "hit_into_play",
    "In play, out(s)": "hit_into_play",
    "In play, no out": "hit_into_play",
    "Called Strike": "called_strike",
    "Foul": "foul",
    "Swinging Strike": "swinging_strike",
    "Blocked Ball": "ball",
    "Swinging Strike (Blocked)": "swinging_strike",
    "Foul Tip": "swinging_strike",
    "Foul Bunt": "foul",
    "Hit By Pitch": "hit_by_pitch",
    "Pitchout": "ball",
    "Missed Bunt": "swinging_strike",
    "Bunt Foul Tip": "swinging_strike",
    "Foul Pitchout": "foul",
    "Ball In Dirt": "ball",
}

SQL_FUNCTION_NAME = "standardize_description"


def _mapping(classes: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(classes.items())])


def standardize_description(description: Column | str,
                            classes: dict[str, str] = DESCRIPTION_CLASSES) -> Column:
    """Result class of a raw description; unknown text and null pass through.

    Matching is exact (case, spaces and Unicode matter).  The mapping is a
    literal map expression, so it runs inside generated code with no Python.
    """
    c = F.col(description) if isinstance(description, str) else description
    return F.coalesce(_mapping(classes)[c], c)


def is_known_description(description: Column | str,
                         classes: dict[str, str] = DESCRIPTION_CLASSES) -> Column:
    """True when the raw text is one of the mapped descriptions (null stays false)."""
    c = F.col(description) if isinstance(description, str) else description
    return F.coalesce(c.isin(list(classes)), F.lit(False))


# Unicode's white space.
WHITE_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def tidy_description(description: Column | str, known: Iterable[str] = DESCRIPTION_CLASSES) -> Column:
    """The known text that a description equals but for the case of A-Z and white space; others stay as they are."""
    c = F.col(description) if isinstance(description, str) else description
    plain = F.translate(F.trim(F.regexp_replace(c, WHITE_SPACE, " ")), ascii_uppercase, ascii_lowercase)
    return F.coalesce(_mapping({text.lower(): text for text in known})[plain], c)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_description_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME,
                                  classes: dict[str, str] = DESCRIPTION_CLASSES) -> str:
    """Register ``name(STRING) -> STRING`` as a session SQL function.

    It is a SQL function (not a Python UDF), so queries that call it keep
    whole-stage code generation.
    """
    pairs = ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in classes.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(description STRING) RETURNS STRING "
        f"RETURN coalesce(map({pairs})[description], description)"
    )
    return name
