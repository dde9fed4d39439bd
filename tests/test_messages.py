"""Tests for event contract and push envelope validation. All corrupt input is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tapeline.operators import consumer, deliveries, messages, push
from tests import builders as make
from tests.builders import (
    ABSENT,
    START,
    at,
    push_envelope,
    make_df,
    message,
    collect_sorted_rows,
)

VALID_FIELD_CASES = [
    ("schema_version", ABSENT, "1.0"),
    ("event_type", ABSENT, "trade"),
    ("event_id", " ", " "),
    ("symbol", 'b"\\😀 ', 'b"\\😀 '),
    ("price", 7, Decimal(7)),
    ("price", 0.1, Decimal("0.1")),
    ("price", "1e3", Decimal(1000)),
    ("price", " +5 ", Decimal(5)),
    ("price", "1_000", Decimal(1000)),
    ("price", "0.000000004", Decimal(0)),
    ("price", "0.000000005", Decimal("1e-8")),
    ("price", "1e-999999999", Decimal(0)),
    ("quantity", "9999999999.999999994", Decimal("9999999999.99999999")),
    ("event_timestamp", "2026-03-10", at(-12 * 3600)),
    ("event_timestamp", "2026-03-10 12:00", START),
    ("event_timestamp", "2026-03-10T08:30:00-03:30", START),
    ("event_timestamp", "2026-03-10T12:00:00.123456999Z", at(0.123456)),
    ("event_timestamp", 1773144000, START),
    ("event_timestamp", "1773144000250", at(0.25)),
    ("event_timestamp", "2026", datetime(1970, 1, 1, 0, 33, 46, tzinfo=UTC)),
]

INVALID_FIELD_VALUES = {
    "schema_version": (None, 1.0, "2.0"),
    "event_type": (None, "Trade"),
    "event_id": (ABSENT, None, "", 7),
    "symbol": (ABSENT, ["BTCUSDT"]),
    "price": (
        ABSENT,
        None,
        True,
        0,
        "-1",
        "0e5",
        "",
        "1,000",
        "_1",
        "NaN",
        "Infinity",
        "1d",
        [1],
    ),
    "quantity": ("0.0", -0.5),
    "event_timestamp": (
        ABSENT,
        False,
        "",
        "2026-02-30",
        "2026-03-10T24:00",
        "0000-01-01",
        10**15,
    ),
}

INVALID_PAYLOAD_CASES = [
    (b"\xff\xfe", "bad_utf8"),
    (None, "bad_json"),
    (b"", "bad_json"),
    (message()[:-1], "bad_json"),
    (message() + "x", "bad_json"),
    (message() + ",1", "bad_json"),
    (message() + "]", "bad_json"),
    (message().replace('"', "'"), "bad_json"),
    ("[1]", "not_object"),
    ("null", "not_object"),
    (message(price="9999999999.999999995"), "overflow"),
    (message(quantity="1e999999999"), "overflow"),
    (message(price="1e10", symbol=""), "contract"),
]

PUSH_RESPONSE_CASES = [
    (push_envelope(message()), 200, None),
    (push_envelope(message(), ABSENT), 200, None),
    (None, 400, "bad_body"),
    ("{", 400, "bad_body"),
    ("[]", 500, "body_not_object"),
    ('{"message": "text"}', 400, "no_message"),
    (push_envelope("", data=ABSENT), 400, "no_data"),
    (push_envelope("", data=None), 400, "no_data"),
    *(
        (push_envelope("", data=data), 400, "bad_base64")
        for data in (1234, "e30", "e3 0", "e3-_")
    ),
    (push_envelope(""), 500, "bad_json"),
    (push_envelope(b"\xff"), 500, "bad_utf8"),
    (push_envelope(message(price="-4321")), 500, "contract"),
]

INVALID_FIELD_CASES = [
    (field, value) for field, values in INVALID_FIELD_VALUES.items() for value in values
]


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    field_cases = [
        (field, value) for field, value, _ in VALID_FIELD_CASES
    ] + INVALID_FIELD_CASES
    payloads = [message(**{field: value}) for field, value in field_cases]
    payloads += ["{}", *(payload for payload, _ in INVALID_PAYLOAD_CASES)]
    records_df = make_df(
        spark, "topic_records", (make.record(*pair) for pair in enumerate(payloads))
    )
    results = messages.validation_results(records_df).toArrow().to_pylist()
    return {payloads[row["record_offset"]]: row for row in results}


@pytest.fixture(scope="module")
def pushed(spark):
    requests = [
        make.push_request(i, body) for i, (body, *_) in enumerate(PUSH_RESPONSE_CASES)
    ]
    return deliveries.from_push(make_df(spark, "push_requests", requests))


@pytest.mark.parametrize(("field", "spelling", "meaning"), VALID_FIELD_CASES)
def test_parses_valid_field_values(verdicts, field, spelling, meaning):
    result = verdicts[message(**{field: spelling})]
    assert (result["fault"], result[field]) == (None, meaning)


@pytest.mark.parametrize(("field", "spelling"), INVALID_FIELD_CASES)
def test_rejects_invalid_field_values(verdicts, field, spelling):
    result = verdicts[message(**{field: spelling})]
    assert (result["fault"], result["broken_fields"]) == ("contract", field)


@pytest.mark.parametrize(("payload", "fault"), INVALID_PAYLOAD_CASES)
def test_invalid_payload_has_no_parsed_values(verdicts, payload, fault):
    assert (verdicts[payload]["fault"], verdicts[payload]["event_id"]) == (fault, None)


def test_reports_all_invalid_fields(verdicts):
    assert (
        verdicts["{}"]["broken_fields"]
        == "event_id,event_timestamp,price,quantity,symbol"
    )


def test_trade_serialization_round_trips(spark, odd_rows):
    events_df = make_df(spark, "market_events", odd_rows["market_events"])
    serialized_df = messages.serialize(events_df).selectExpr(
        "binary(message) AS payload"
    )
    decoded_df = messages.validate(serialized_df).filter("fault IS NULL")
    columns = ("event_id", "event_type", *deliveries.TRADE_VALUES)
    withheld = collect_sorted_rows(messages.unpublishable_events(events_df), *columns)
    assert withheld
    assert sorted(collect_sorted_rows(decoded_df, *columns) + withheld) == sorted(
        collect_sorted_rows(events_df, *columns)
    )


def test_push_requests_return_expected_status_codes(pushed):
    responses = collect_sorted_rows(
        push.outcomes(pushed), "request_id", "outcome_code", "fault"
    )
    assert responses == [
        (i, code, fault) for i, (_, code, fault) in enumerate(PUSH_RESPONSE_CASES)
    ]


def test_worker_log_lines_have_sorted_keys_and_no_payload(pushed):
    lines = [
        line
        for (line,) in collect_sorted_rows(
            push.log_lines(push.log_records(pushed)), "line"
        )
    ]
    assert len(lines) == 5
    for line in lines:
        fields = json.loads(line)
        assert list(fields) == sorted(fields)
        assert ("error_message" in fields) == (fields["status"] == "error")
        assert "4321" not in line and "100.5" not in line


def test_consumer_log_lines(spark):
    records = [
        make.record(2**40, message('a"b'), seconds=1.2346),
        make.record(1, message("early"), seconds=-2),
        make.record(2, None),
        make.record(3, message(price=0, symbol="")),
    ]
    logs_df = consumer.log_records(
        deliveries.from_topic(make_df(spark, "topic_records", records))
    )
    processed = {"status": "processed"}
    assert [
        json.loads(text)
        for _, text in collect_sorted_rows(logs_df, "record_offset", "line_text")
    ] == [
        processed | {"event_id": "early", "offset": 1, "processing_lag_seconds": -2},
        {"status": "error", "error": "the message is not valid JSON"},
        {"status": "error", "error": "invalid or missing fields: price, symbol"},
        processed
        | {"event_id": 'a"b', "offset": 2**40, "processing_lag_seconds": 1.235},
    ]


@pytest.mark.parametrize(
    ("setting", "interval"),
    [
        ("10", 10),
        (" 7 ", 7),
        (1, 1),
        (None, 25),
        ("", 25),
        ("0", 25),
        ("-3", 25),
        ("2.5", 25),
    ],
)
def test_refresh_interval_falls_back_to_default(setting, interval):
    assert consumer.refresh_interval(setting) == interval


def test_validation_handles_deep_nesting_and_long_keys_in_extra_fields(spark):
    nested_json = '[{"a": ' * 600 + '"]}"' + "}]" * 600
    expected_faults = {
        f'"extra": {nested_json}': None,
        f'"{"k" * 60_000}": 1': None,
        f'"extra": {{"{"k" * 60_000}" : {nested_json}}}': None,
        f'"extra": {nested_json.replace("}]", " 2}]", 1)}': "bad_json",
        f'"extra": {nested_json.replace("}]}]", "]}}]", 1)}': "bad_json",
        f'"extra": {nested_json[:-1]}': "bad_json",
        f'"extra": {nested_json}}}, {{"second": 1': "bad_json",
        f'"{"k" * 60_000}\\x": 1': "bad_json",
    }
    payloads = [f"{message()[:-1]}, {extra}}}" for extra in expected_faults]
    records_df = make_df(
        spark, "topic_records", [make.record(*pair) for pair in enumerate(payloads)]
    )
    actual = collect_sorted_rows(
        messages.validation_results(records_df), "record_offset", "fault", "price"
    )
    assert [row[1:] for row in actual] == [
        (fault, None if fault else Decimal("100.5"))
        for fault in expected_faults.values()
    ]
