"""Game JSON helpers: validity checks and typed parsing of game payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moundkit.schemas import GAME_SCHEMA, GAME_STATE_SCHEMA

_GAME_PK_ONLY = T.StructType([T.StructField("gamePk", T.IntegerType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else (false for null or cut-off text).

    The parser stops after the first value, so what follows it is looked for by
    reading the text as an element of an array, alone and before another one: a
    bracket in the text can end the first array early, but then not the second.
    """
    alone = F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), _col(text), F.lit(",null]"))) == 2
    return F.json_object_keys(_col(text)).isNotNull() & F.coalesce(alone & first, F.lit(False))


def value_text(value: Column | str) -> Column:
    """Message bytes viewed as text, without validating the encoding."""
    return _col(value).cast("string")


def is_utf8(value: Column | str) -> Column:
    return F.is_valid_utf8(value_text(value))


def decoded_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value_text(value))


def game_pk_of(text: Column | str) -> Column:
    """``gamePk`` of a game object when it is a 32-bit integer, else null.

    The key must be spelled exactly ``gamePk``; strings, fractions and values
    outside the int range parse to null.
    """
    return F.from_json(_col(text), _GAME_PK_ONLY)["gamePk"]


def _open_texts(kind: T.DataType) -> T.DataType:
    """The type with variants in place of texts: a text field would also take numbers and objects."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _open_texts(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _closed_texts(value: Column, kind: T.DataType) -> Column:
    """Back to the declared type; a variant that isn't a text is null."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_closed_texts(value[f.name], f.dataType).alias(f.name) for f in kind)))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, T.StringType) else value


def parse_strictly(text: Column | str, schema: T.StructType) -> Column:
    """JSON read with a declared schema; a field of another type is null while its siblings stay."""
    parsed = F.array(F.from_json(_col(text), _open_texts(schema)))  # an array's element is parsed once for all its fields
    return F.get(F.transform(parsed, lambda game: _closed_texts(game, schema)), F.lit(0))


def parse_game(text: Column | str) -> Column:
    """Parse game JSON into the fixed game struct (gamePk, gameDate, teams)."""
    return parse_strictly(text, GAME_SCHEMA)


def parse_game_state(text: Column | str) -> Column:
    """Parse game JSON into the wider struct used for current game state."""
    return parse_strictly(text, GAME_STATE_SCHEMA)
