"""Helpers for parsing JSON that may be malformed or contain quoted numbers and unknown fields.

Documents are parsed with Spark's VARIANT type. Unlike ``from_json``, it rejects anything that is not
strict JSON, preserves decimal precision and keeps a type mismatch in one field from affecting the others.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillflow.functions.numbers import try_parse_as

VARIANT_MAP_SCHEMA = "map<string,variant>"

# Matches a quoted string, an unquoted token with an optional trailing colon, or any other single character.
_JSON_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]++|\\.)*+"|[^"\s,:\[\]{}]++(?:\s*+:)?|."""
_JSON_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
# VARIANT stores up to this many digits exactly, and only for numbers written without an exponent.
_MAX_DECIMAL_PRECISION = 38
_INEXACT_NUMBER_PATTERN = rf"[0-9](?:[eE][-+]?[0-9]|[0-9.]{{{_MAX_DECIMAL_PRECISION}}})"
_MAX_EXPONENT = 9999


def string_struct_schema(field_names: Iterable[str]) -> str:
    """Return the DDL schema of a struct with a string field for each of ``field_names``."""
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


def parse_json_object(json_col: Column, schema: str) -> Column:
    """Parse ``json_col`` as the struct or map type ``schema``, or return null if it is not a single JSON object.

    The parser ignores anything after the first complete value. To detect trailing content, the input is wrapped
    in an array with its own hash as a sentinel, which is the second element only if the input is exactly one value.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            F.try_variant_get(parsed, "$[0]", schema),
        )

    # Bind the parsed value to a lambda variable so it can be referenced twice without reparsing.
    return F.transform(F.array(wrapped), extract_if_valid)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it, but never through
    a generator. Filters on other columns can still be pushed down.
    """
    return F.explode(F.array(expr))


def cast_fields(document: Column, fields: Iterable[StructField]) -> list[Column]:
    """Cast the string fields of a parsed ``document`` to their declared types. Invalid values become null."""
    return [
        try_parse_as(document[field.name], field.dataType).alias(field.name)
        for field in fields
    ]


def normalize_json_numbers(json_col: Column) -> Column:
    """Rewrite the numbers in ``json_col`` so that none is parsed as a double. Invalid JSON stays invalid.

    Scientific notation is expanded to plain digits, and numbers too long to be stored exactly are quoted.
    """

    def normalize_token(token: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            F.regexp_extract(token, _JSON_NUMBER_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
        point_position = F.length(integer_part) + shift
        padded_digits = F.concat(
            F.repeat(F.lit("0"), 1 - point_position),
            integer_part,
            fraction,
            F.repeat(F.lit("0"), shift),
        )
        decimal_string = F.overlay(
            padded_digits, F.lit("."), F.greatest(point_position, F.lit(1)) + 1, 0
        )
        plain_notation = F.concat(
            sign,
            F.regexp_replace(
                decimal_string, r"\A0+(?=[0-9])|\.0*\z|(?<=[1-9])0+\z", ""
            ),
        )
        normalized = F.when(
            shift.between(-_MAX_EXPONENT, _MAX_EXPONENT), plain_notation
        ).otherwise(token)
        overflow_pattern = (
            rf"\A(?=.*[eE]|-?(?:0\.)?+(?:\.?[0-9]){{{_MAX_DECIMAL_PRECISION + 1}}})(.+)"
        )
        return F.when(
            token.rlike(_JSON_NUMBER_PATTERN),
            F.regexp_replace(normalized, overflow_pattern, '"$1"'),
        ).otherwise(token)

    tokens = F.regexp_extract_all(json_col, F.lit(_JSON_TOKEN_PATTERN), 0)
    return F.when(
        json_col.rlike(_INEXACT_NUMBER_PATTERN),
        F.array_join(F.transform(tokens, normalize_token), ""),
    ).otherwise(json_col)


def variant_to_string(value: Column) -> Column:
    """Cast a VARIANT to string. Strings are unquoted; exact numbers use plain notation without trailing fractional zeros."""
    return value.cast("string")


def variant_to_string_with_fraction(value: Column) -> Column:
    """Cast a VARIANT to string, keeping ``.0`` on whole-valued decimals so that 1.0 and "1.0" compare equal."""
    text = value.cast("string")
    has_lost_fraction = F.schema_of_variant(value).startswith("D") & ~text.contains(".")
    return F.when(has_lost_fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize ``columns`` as single-line JSON, omitting nulls and keeping microsecond timestamp precision."""
    return F.to_json(
        F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
