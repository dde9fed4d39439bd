"""Fuzz message validation with synthetic corrupt payloads against a standard-library reference."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from tapeline.operators import messages
from tests import builders as make
from tests.builders import make_df, collect_sorted_rows

AMOUNTS = (
    "1_250.5",
    "0.000000015",
    "9999999999.99999999",
    "2.5e-3",
    " 7 ",
    ".5",
    12.25,
    3,
)
TIMES = (
    "2024-02-29T23:59:59.1234567+05:30",
    "0001-01-01 00:00",
    "9999-12-31",
    "1773144000",
    -17,
)
MUTATION_CHARS = '0123456789012-+.:_eTZ "\\,{}[]\té'
OVERFLOW_THRESHOLD = Decimal(10**10)


def _mutate_text(rng: Random, text: object) -> object:
    """Insert, delete or replace one character in a string with 50% probability."""
    if not isinstance(text, str) or rng.random() < 0.5:
        return text
    index = rng.randrange(len(text) + 1)
    return (
        text[:index]
        + rng.choice((*MUTATION_CHARS, ""))
        + text[index + rng.randrange(2) :]
    )


def _parse_amount(value: object) -> Decimal | None:
    digits = r"\d+(_\d+)*"
    number_pattern = (
        rf"\s*[+-]?({digits}\.?({digits})?|\.{digits})([eE][+-]?{digits})?\s*"
    )
    if not re.fullmatch(number_pattern, str(value), re.ASCII) or Decimal(value) <= 0:
        return None
    return min(Decimal(value), OVERFLOW_THRESHOLD).quantize(
        Decimal("1e-8"), ROUND_HALF_UP
    )


def _parse_timestamp(value: object) -> datetime | None:
    iso_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        if re.fullmatch(r"[+-]?\d+", str(value)):
            unit = "milliseconds" if abs(int(value)) > 2e10 else "seconds"
            return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(**{unit: int(value)})
        if re.fullmatch(iso_pattern, str(value)):
            timestamp = datetime.fromisoformat(value)
            return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    except (ValueError, OverflowError):
        pass
    return None


def _reference_validation(payload: str) -> tuple:
    try:
        fields = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "bad_json", None, None, None
    amounts = _parse_amount(fields.get("price")), _parse_amount(fields.get("quantity"))
    values = *amounts, _parse_timestamp(fields.get("event_timestamp"))
    has_identifiers = all(
        isinstance(fields.get(n), str) and fields[n] for n in ("event_id", "symbol")
    )
    constants = fields.get("schema_version", "1.0"), fields.get("event_type", "trade")
    if None in values or not has_identifiers or constants != ("1.0", "trade"):
        return "contract", None, None, None
    return (
        ("overflow", None, None, None)
        if OVERFLOW_THRESHOLD in amounts
        else (None, *values)
    )


def test_validation_matches_reference_implementation(spark):
    rng, payloads = Random(0), []
    for _ in range(20_000):
        pools = {"price": AMOUNTS, "quantity": AMOUNTS, "event_timestamp": TIMES}
        fields = {
            name: _mutate_text(rng, rng.choice(pool)) for name, pool in pools.items()
        }
        payloads.append(_mutate_text(rng, make.message(**fields)))
    records_df = make_df(
        spark, "topic_records", (make.record(*pair) for pair in enumerate(payloads))
    )
    columns = ("record_offset", "fault", "price", "quantity", "event_timestamp")
    actual = collect_sorted_rows(messages.validation_results(records_df), *columns)
    assert {row[1] for row in actual} == {None, "bad_json", "contract", "overflow"}
    assert [
        (payloads[row[0]], row)
        for row in actual
        if row[1:] != _reference_validation(payloads[row[0]])
    ] == []
