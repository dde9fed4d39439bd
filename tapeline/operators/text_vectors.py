"""Embed short trade descriptions and search queries in a shared vector space.

Text is parsed into terms: words, dates, prices, quantities and times of day. Each kind of term has
its own dimensions, where values are encoded as random Fourier features (Rahimi and Recht, 2007).
Similar amounts and times get similar vectors, while distinct words and dates get nearly orthogonal
ones. No trained model is required.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import HOUR, format_iso_timestamp


class _TermKind(NamedTuple):
    """Fourier feature parameters for one kind of term.

    ``waves`` is the number of frequencies, ``reach`` is the kernel bandwidth (values that far apart
    have a similarity of about 0.6), and ``weight`` is the squared norm of a term's vector.
    """

    waves: int
    reach: float
    weight: float


# Amounts are log-scaled, so a bandwidth of 0.02 is 2%. Each frequency uses two dimensions.
_TERM_KINDS = {
    "word": _TermKind(80, 1.0, 1.0),
    "date": _TermKind(48, 1.0, 1.0),
    "price": _TermKind(48, 0.02, 0.6),
    "quantity": _TermKind(8, 1.0, 0.02),
    "time": _TermKind(8, 3 * HOUR, 0.02),
}

_NUMBER_PATTERN = r"\d+(\.\d*)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_STOP_WORDS = ("trade", "of", "at", "on")


def trade_description() -> Column:
    """Format a trade as text, e.g. ``BTCUSDT trade of 0.5 at 67500.0 on 2026-01-01T00:00:00Z``."""
    quantity, price = (F.col(name).cast("double") for name in ("quantity", "price"))
    parts = (
        "symbol",
        "event_type",
        F.lit("of"),
        quantity,
        F.lit("at"),
        price,
        F.lit("on"),
    )
    return F.concat_ws(" ", *parts, format_iso_timestamp("event_timestamp"))


def encode(rows: DataFrame, text: str = "content") -> DataFrame:
    """Add an L2-normalized ``embedding`` of a text column; text with no terms gets all zeros."""
    feature_params = [
        (_frequencies(kind), (kind.weight / kind.waves) ** 0.5)
        for kind in _TERM_KINDS.values()
    ]

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind_ids, values = (
                field.to_numpy() for field in batch["_terms"].flatten().flatten()
            )
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["_terms"].value_lengths()
            )
            blocks = []
            for kind_id, (frequencies, amplitude) in enumerate(feature_params):
                phases = np.outer(values[kind_ids == kind_id], frequencies) % (
                    2 * np.pi
                )
                phases = phases.astype(np.float32)
                block = np.zeros((batch.num_rows, 2 * len(frequencies)), np.float32)
                unique_rows, start_indices = np.unique(
                    row_indices[kind_ids == kind_id], return_index=True
                )
                features = np.hstack([np.cos(phases), np.sin(phases)])
                block[unique_rows] = np.add.reduceat(features, start_indices)
                blocks.append(amplitude * block)
            matrix = np.hstack(blocks)
            matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * matrix.shape[1]
            vectors = pa.ListArray.from_arrays(offsets, matrix.ravel())
            yield batch.drop_columns("_terms").append_column("embedding", vectors)

    tokenized = rows.withColumn("_words", _words(text)).withColumn(
        "_terms", _parse_terms(F.col("_words"))
    )
    schema = f"{rows.schema.toDDL()}, embedding ARRAY<FLOAT>"
    return tokenized.drop("_words").mapInArrow(embed_batches, schema)


def search_texts(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Build the ``content`` to embed for each probe with non-blank query text.

    Only distinct dates, prices and symbols known from ``events`` are kept. Other tokens would only
    add noise, and a repeated token would outweigh the rest.
    """
    normalized_symbols = (
        events.select("symbol")
        .distinct()
        .select(_lower(F.btrim("symbol", F.lit(string.whitespace))))
    )
    symbol_lookup = (
        normalized_symbols.toDF("word").distinct().withColumn("is_symbol", F.lit(True))
    )
    tokens = probes.select(
        "probe_id", F.explode(F.array_distinct(_words("query_text"))).alias("word")
    )
    is_search_term = F.col("is_symbol") | F.col("word").rlike(
        rf"^({_NUMBER_PATTERN}|{_DATE_PATTERN})\z"
    )
    search_terms = F.sort_array(F.collect_list(F.when(is_search_term, F.col("word"))))
    flagged_tokens = tokens.join(symbol_lookup, "word", "left")
    return flagged_tokens.groupBy("probe_id").agg(
        F.array_join(search_terms, " ").alias("content")
    )


def _frequencies(kind: _TermKind) -> np.ndarray:
    """Return frequencies at evenly spaced normal quantiles to approximate a Gaussian kernel."""
    quantiles = 0.5 + (np.arange(kind.waves) + 0.5) / (2 * kind.waves)
    return (
        np.array([NormalDist().inv_cdf(quantile) for quantile in quantiles])
        / kind.reach
    )


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> Column:
    return F.array_remove(F.split(_lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def _parse_terms(tokens: Column) -> Column:
    """Parse tokens into (kind index, value) structs. A number in "of ... at" is a quantity."""

    def make_term(kind: str, value: Column) -> Column:
        return F.struct(
            F.lit([*_TERM_KINDS].index(kind)).alias("kind"),
            value.cast("double").alias("value"),
        )

    def parse_token(token: Column, index: Column) -> Column:
        log_amount = F.log(
            F.least(F.greatest(token.try_cast("double"), F.lit(1e-9)), F.lit(1e18))
        )
        is_quantity = (F.get(tokens, index - 1) == "of") & (
            F.get(tokens, index + 1) == "at"
        )
        day = token.substr(1, 10)
        hour = token.substr(12, 2)
        minute = token.substr(15, 2)
        date_term = make_term("date", F.hash(day))
        time_term = make_term(
            "time", HOUR * (hour.try_cast("int") + minute.try_cast("int") / 60)
        )
        return (
            F.when(token.isin(*_STOP_WORDS), F.array())
            .when(
                token.rlike(rf"^{_DATE_PATTERN}\z") & day.try_cast("date").isNull(),
                F.array(),
            )
            .when(token.rlike(rf"^{_DATE_PATTERN}\z"), F.array(date_term))
            .when(
                token.rlike(rf"^{_DATE_PATTERN}t\d\d:\d\d"),
                F.array(date_term, time_term),
            )
            .when(
                ~token.rlike(rf"^{_NUMBER_PATTERN}(e-?\d+)?\z"),
                F.array(make_term("word", F.hash(token))),
            )
            .when(is_quantity, F.array(make_term("quantity", log_amount)))
            .otherwise(F.array(make_term("price", log_amount)))
        )

    return F.flatten(F.transform(tokens, parse_token))
