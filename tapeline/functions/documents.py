"""Strict JSON parsing and type-aware field access.

Spark's JSON readers are too permissive for validation: they coerce numbers to strings on request
and ignore anything after the first value. The input is therefore parsed as the first element of
``[text, checksum]``, where the checksum is a hash of the text. The checksum is parsed as the second
element only if the text is exactly one JSON value. A *document* is that two-element variant.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.extreme_json import (
    MIN_EXTREME_JSON_LENGTH,
    truncate_to_parser_limits,
)


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push down filters on a generator's output.
    """
    return F.inline(F.array(F.struct(*columns)))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add named columns behind a ``pushdown_barrier``."""
    return rows.select(
        "*", pushdown_barrier(*(column.alias(name) for name, column in columns.items()))
    )


def with_parsed_json(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into a document in ``output_col``, or null if it is not strict JSON."""
    fast_parse, fallback_parse, verified_document = _parsing_steps()
    json_df = rows.withColumn("_json", F.col(input_col))
    parsed_df = json_df.withColumn("_sealed", fast_parse).withColumn(
        "_sealed", fallback_parse
    )
    return evaluate_once(parsed_df, **{output_col: verified_document}).drop(
        "_json", "_sealed"
    )


@cache
def _parsing_steps() -> tuple[Column, Column, Column]:
    """Build the fast parse, fallback parse and checksum verification expressions.

    The fallback is more expensive, so it runs only on long inputs that fail the fast parse.
    """
    text = F.col("_json")
    checksum = F.xxhash64("_json")
    document = F.col("_sealed")

    def parse(json_text: Column) -> Column:
        return F.try_parse_json(
            F.concat(
                F.lit("["), json_text, F.lit(","), checksum.cast("string"), F.lit("]")
            )
        )

    may_exceed_limits = document.isNull() & (
        F.octet_length(text) >= MIN_EXTREME_JSON_LENGTH
    )
    return (
        parse(text),
        F.when(may_exceed_limits, parse(truncate_to_parser_limits(text))).otherwise(
            document
        ),
        F.when(F.try_variant_get(document, "$[1]", "bigint") == checksum, document),
    )


def get_field(document: str, path: str = "", as_type: str = "variant") -> Column:
    """Extract the field at a dotted path (the root by default) and cast it to a Spark type.

    As a variant, the result is SQL NULL only if the field is missing; a JSON null is a value.
    """
    return F.try_variant_get(document, f"$[0].{path}" if path else "$[0]", as_type)


def is_object(document: str, path: str = "") -> Column:
    """Check whether the field at ``path`` (the root by default) is a JSON object."""
    return get_field(document, path, "struct<>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant, or null if the value is missing.

    The type is one of 'string', 'number', 'boolean', 'null', 'array' or 'object'.
    """
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    json_types = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    )
    return F.try_element_at(json_types, type_prefix)


def get_string_field(document: str, path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    # Strings are the only JSON values that can be cast to binary.
    return get_field(document, path, "binary").cast("string")


def get_number_field(document: str, path: str) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    return F.when(
        json_type(get_field(document, path)) == "number",
        get_field(document, path, "double"),
    )


def get_integer_field(document: str, path: str) -> Column:
    """Return the field if it is a JSON integer that fits in a bigint, otherwise null.

    Numbers written with a decimal point or exponent do not count as integers.
    """
    is_integer = F.schema_of_variant(get_field(document, path)) == "BIGINT"
    return F.when(is_integer, get_field(document, path, "bigint"))


def to_sorted_json(**fields: Column) -> Column:
    """Serialize fields as a JSON object with sorted keys, including null values."""
    sorted_fields = [fields[name].alias(name) for name in sorted(fields)]
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "false"})
