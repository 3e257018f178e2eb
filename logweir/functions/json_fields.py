"""Strict JSON parsing without type coercion.

``from_json`` coerces numbers to strings, ignores trailing content and partially parses malformed
documents. That is too lenient for message validation, so these functions use the variant type.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from logweir.functions.numbers import finite_or_null

# Maps each Spark type to the variant type required of the JSON value.
_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}
# The parser rejects numbers longer than 1,000 characters. No supported type holds even 320 digits,
# so longer digit sequences are truncated, except inside strings.
_MAX_NUMBER_LENGTH = 1_000
_STRING_OR_LONG_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+"?)|(?<!\d)(\d{320})\d+'


def parse_json(spark: SparkSession, text: Column) -> Column:
    """Parse a string containing exactly one JSON value, for use with this module's functions.

    If an object has duplicate keys, the last value is used. Spark only supports this through a
    session config, which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    truncated = regexp_replace(text, _STRING_OR_LONG_DIGITS_PATTERN, "$1$2")
    value = when(octet_length(text) > _MAX_NUMBER_LENGTH, truncated).otherwise(text)
    # The parser stops after one value, so wrap the text in an array to detect trailing content.
    # The text's own hash is used as a sentinel on both sides because the input cannot forge it.
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(
        concat(lit("["), concat_ws(",", sentinel, value, sentinel), lit("]"))
    )


def is_object(document: Column) -> Column:
    """Check that the parsed text was a single well-formed JSON object with no extra content."""
    leading, trailing = (
        try_variant_get(document, f"$[{i}]", "variant") for i in (0, 2)
    )
    sentinels_match = to_json(leading).eqNullSafe(to_json(trailing))
    return try_variant_get(document, "$[1]", "struct<>").isNotNull() & sentinels_match


def has_value(document: Column, path: str) -> Column:
    """Check whether a non-null value exists at the dotted path."""
    value = _get_variant(document, path)
    return value.isNotNull() & ~is_variant_null(value)


def get_typed_field(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a dotted path if it has the given type, otherwise null.

    Quoted numbers count as strings, ``120.0`` is not an integer, and doubles must be finite.
    """
    value = _get_variant(document, path)
    actual_type = schema_of_variant(value)
    if data_type == "double":
        is_number = actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith(
            "DECIMAL"
        )
        return when(is_number, finite_or_null(value.try_cast("double")))
    # Casting a variant builds an expression per value, which is slower than casting via a string.
    cast_input = value if data_type == "string" else to_json(value)
    return when(
        actual_type == _VARIANT_TYPES[data_type], cast_input.try_cast(data_type)
    )


def _get_variant(document: Column, path: str) -> Column:
    return try_variant_get(document, f"$[1].{path}", "variant")
