"""Support for valid JSON that exceeds Spark's parser limits on nesting depth or key length."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.arrays import let, cumulative_sum

# Shorter inputs cannot hit either parser limit: 1,000 nesting levels or 50,000-character keys.
MIN_EXTREME_JSON_LENGTH = 1990

_MAX_DEPTH = 64
_MAX_KEY_LENGTH = 40_000
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++'


def truncate_to_parser_limits(text: Column) -> Column:
    """Rewrite ``text`` so that Spark can parse it if and only if the original is valid JSON.

    Content nested more than 64 levels deep is validated and then dropped, and oversized keys are
    replaced with their SHA-256 hash. All other fields are preserved.
    """
    tokens = let(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), _shorten_long_keys
    )
    return let(tokens, lambda x: let(_nesting_depths(x), partial(_truncate_nesting, x)))


def _nesting_depths(tokens: Column) -> Column:
    def get_depth_delta(token: Column) -> Column:
        return _is_open_bracket(token).cast("int") - _is_close_bracket(token).cast(
            "int"
        )

    return cumulative_sum(F.transform(tokens, get_depth_delta))


def _truncate_nesting(tokens: Column, depths: Column) -> Column:
    def is_within_max_depth(token: Column, index: Column) -> Column:
        return F.get(depths, index) - _is_open_bracket(token).cast("int") <= _MAX_DEPTH

    is_balanced = (F.array_min(depths) == 0) & (F.element_at(depths, -1) == 0)
    is_valid = F.try_parse_json(_flatten_containers(tokens, depths)).isNotNull()
    return F.when(
        is_balanced & is_valid, F.array_join(F.filter(tokens, is_within_max_depth), "")
    )


def _flatten_containers(tokens: Column, depths: Column) -> Column:
    """Flatten all objects and arrays into one JSON array, leaving null where each was nested."""

    def expand_token(token: Column, index: Column) -> Column:
        def make_entry(level: Column, text: Column) -> Column:
            return F.struct(
                level.alias("level"), index.alias("place"), text.alias("text")
            )

        level = F.get(depths, index) + _is_close_bracket(token).cast("int")
        placeholder = make_entry(level - 1, F.lit(" null "))
        opening_entries = F.array(
            placeholder, make_entry(level, F.concat(F.lit(","), token))
        )
        return F.when(_is_open_bracket(token), opening_entries).otherwise(
            F.array(make_entry(level, token))
        )

    sorted_entries = F.sort_array(F.flatten(F.transform(tokens, expand_token)))
    return F.concat(F.lit("["), F.array_join(sorted_entries["text"], ""), F.lit("]"))


def _is_open_bracket(token: Column) -> Column:
    return token.isin("[", "{")


def _is_close_bracket(token: Column) -> Column:
    return token.isin("]", "}")


def _shorten_long_keys(tokens: Column) -> Column:
    def hash_if_long_key(token: Column, index: Column) -> Column:
        is_long_key = (
            (F.octet_length(token) > _MAX_KEY_LENGTH)
            & F.get(tokens, index + 1).rlike(r"^\s*+:")
            & F.try_parse_json(token).isNotNull()
        )
        return F.when(
            is_long_key, F.format_string('"%s"', F.sha2(token, 256))
        ).otherwise(token)

    return F.transform(tokens, hash_if_long_key)
