"""Column functions for JSON text, built on Spark's variant type.

Spark's JSON parser stops after the first complete value and ignores what
follows, so ``{"a": 1} junk`` would parse. ``with_strict_json`` instead wraps the
text as the first element of a two-element array whose second element is a
marker string; the text is one complete JSON value exactly when the wrapped
text parses and the marker is the second and last element. Repeated keys keep
their last value (the session setting ``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER = "\u0001end"
_MARKER_JSON = '"\\u0001end"'


def with_strict_json(df: DataFrame, text: str, target: str) -> DataFrame:
    """Adds ``target``: the variant of ``text`` when it is exactly one JSON value, else NULL.

    A JSON ``null`` gives a variant null (kind 'VOID'), not SQL NULL. The
    wrapped text is parsed once into its own column, which later expressions
    refer to instead of repeating the parse.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("\n," + _MARKER_JSON + "]")))
    scratch = f"_{target}_wrapped"
    parsed = df.withColumn(scratch, wrapped)
    complete = F.coalesce(
        (F.try_variant_get(F.col(scratch), "$[1]", "string") == F.lit(_MARKER))
        & F.try_variant_get(F.col(scratch), "$[2]", "variant").isNull(),
        F.lit(False),
    )
    return parsed.withColumn(target, F.when(complete, F.try_variant_get(F.col(scratch), "$[0]", "variant"))).drop(
        scratch
    )


def kind(value: Column) -> Column:
    """Type name of a variant: 'OBJECT<...>', 'ARRAY<...>', 'BIGINT', 'STRING', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return kind(value).startswith("ARRAY")


def field(value: Column, key: str) -> Column:
    """The variant at a top-level key of an object; NULL when absent."""
    return F.try_variant_get(value, f"$['{key}']", "variant")


def has_key(value: Column, key: str) -> Column:
    """True when an object has the key, whatever its value (null included)."""
    return F.coalesce(F.map_contains_key(value.try_cast("map<string,variant>"), F.lit(key)), F.lit(False))


def string_value(value: Column) -> Column:
    """The text of a JSON string; NULL for any other kind."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """The bigint of a JSON integer within bigint range; NULL for any other kind."""
    return F.when(kind(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def integer_text(value: Column) -> Column:
    """The decimal text of a JSON integer, also beyond bigint range (up to 38 digits); NULL for any other kind."""
    wide = F.try_variant_get(value, "$", "decimal(38,0)")
    beyond = kind(value).rlike(r"^DECIMAL\([0-9]+,0\)\z") & (wide != wide.try_cast("bigint")).isNull()
    return F.when(kind(value) == "BIGINT", F.try_variant_get(value, "$", "string")).when(beyond, wide.cast("string"))


def long_integer_text(value: Column, text: Column, key: str, position: Column) -> Column:
    """The digits of a JSON integer that no number type holds, from the array at ``key`` of the JSON ``text``; NULL for others.

    The variant keeps such an integer as a rounded DOUBLE.
    """
    written = F.get(F.from_json(text, f"`{key}` array<string>").getField(key), position)
    return F.when((kind(value) == "DOUBLE") & written.rlike(r"^-?[0-9]+\z"), written)


def digits_value(text: Column) -> Column:
    """The bigint of a text made of ASCII digits only; NULL otherwise or out of range."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def array_items(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for other kinds."""
    return F.when(is_array(value), value.try_cast("array<variant>"))


def object_entries(value: Column) -> Column:
    """An object as ``map<string, variant>``, in key order."""
    return value.try_cast("map<string,variant>")
