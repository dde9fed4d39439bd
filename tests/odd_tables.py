"""Generate a small synthetic edge-case dataset for tests, with many deliberately malformed records.

Every table is skewed, with one hot key holding about a third of the rows. Timestamps include ties
and values on window and threshold boundaries. Strings vary in case, whitespace and Unicode script.
Nulls and duplicates appear wherever they are allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tapeline.functions.contract import PUSH_TOPIC, STREAM_TOPIC
from tapeline.operators import consumer
from tapeline.operators.embeddings import DIMENSIONS
from tapeline.operators.logs import REFRESH
from tapeline.sources.schemas import TABLES
from tests import builders as make
from tests.builders import ABSENT

SECONDS_PER_DAY = 86_400
SYMBOLS = (
    *("BTCUSDT", "btcusdt", " BTCUSDT", "ETHUSDT", 'A"B\\C'),
    *("\u00c9", "E\u0301", "～", "😀", "a/b=%"),
)
EVENT_IDS = (
    *(f"e{number}" for number in range(120)),
    "E1",
    "e1 ",
    " ",
    "8",
    "～",
    "😀",
    "a\tb",
)
PRICES = (
    "0.00000001",
    "0.00000002",
    "1",
    "99.99999999",
    "67500.12345678",
    "9999999999.99999999",
)
DURATIONS = (2000, 0, -1, 0.999, 1, 32, 2000.5, 5001, 1e12, "5", True)

MALFORMED_PAYLOADS = (
    *(
        None,
        b"",
        b"\xff\xfe",
        b"\xed\xa0\x80",
        "plain text",
        "[1]",
        "null",
        '"text"',
        "{}",
        "17",
    ),
    *(make.message()[:-1], make.message() + " {}", make.message().replace('"', "'")),
)
EDGE_CASE_FIELDS = {
    "schema_version": (ABSENT, None, 1.0, "2.0"),
    "event_id": (ABSENT, None, 7, ""),
    "symbol": (ABSENT, ["BTCUSDT"], ""),
    "event_type": (ABSENT, None, "Trade"),
    "price": (
        7,
        0.25,
        " +1_0.5e1 ",
        "0.000000004",
        "0.000000005",
        "9999999999.999999995",
        0,
        "x",
    ),
    "quantity": (ABSENT, True, "-1", "1e10", "NaN", ".5", "5.", "1__0"),
    "event_timestamp": (
        *(
            "2026-03-10",
            "2026-03-10 12:00",
            "2026-03-10T12:00:59.9999999-03:30",
            "2026-02-30",
        ),
        *(
            "0001-01-01",
            "9999-12-31T23:59:59Z",
            "1969-12-31T23:59:59.5",
            1773144000,
            "-1",
        ),
        *(1773144000123, "2026-03-10T25:00", False, ""),
    ),
    "extra": ({"price": "nested", "list": [1, None]}, "x" * 5000, 1.5, None),
}
MALFORMED_BODIES = (
    None,
    "",
    "{",
    "[]",
    "{}",
    '{"message": 3}',
    '{"message": {"messageId": "m1"}}',
)


class _RandomDataGenerator(Random):
    def hot(self, values: Sequence):
        """Sample with skew: return the first value with probability 1/3, else choose uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def seconds(self) -> float:
        """Return a time offset in one of a few bursts spread over days, often on a boundary."""
        burst_start = self.hot(
            (
                0,
                5070,
                43_170,
                129_600,
                -2 * SECONDS_PER_DAY,
                -5 * SECONDS_PER_DAY - 1800,
                5 * SECONDS_PER_DAY,
            )
        )
        offset = self.choice((0, 10, 60, 300, 600)) * self.randrange(6)
        return burst_start + offset + self.hot((0, 0, 1e-6, -1e-6, 0.5, 59))

    def message(self) -> str | bytes | None:
        if self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)
        fields = {
            "event_id": self.hot(EVENT_IDS[::-1]) + self.choice(("", "", "-new")),
            "symbol": self.hot(SYMBOLS),
            "price": self.hot(PRICES),
            "event_timestamp": make.at(self.seconds()).isoformat(),
        }
        for name in self.sample(sorted(EDGE_CASE_FIELDS), self.choice((0, 0, 1, 1, 2))):
            fields[name] = self.choice(EDGE_CASE_FIELDS[name])
        return make.message(**fields)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    runs = [
        *(
            make.run(1),
            make.run(2),
            make.run(3, stamp="20260310130000"),
            make.run(4, 1000),
        ),
        *(
            make.run(5, 7),
            make.run(6, stamp="2026-03"),
            make.run(7, -1, ""),
            make.run(-8, 5000),
        ),
    ]
    return {
        "market_events": _generate_trades(rng),
        "minute_aggregates": _generate_minute_aggregates(rng),
        "topic_records": [
            make.record(2**31 + 3 * n, rng.message(), rng.seconds(), rng.hot((0, 1, 5)))
            for n in range(400)
        ],
        "push_requests": [
            make.push_request(n, _generate_push_body(rng), rng.seconds())
            for n in range(-5, 300)
        ],
        "consumer_metrics": _samples(rng),
        "service_logs": _with_duplicates(
            rng, [_generate_log_entry(rng, log_id) for log_id in range(700)]
        ),
        "load_runs": runs,
        "batch_lines": _generate_batch_lines(rng),
        "publish_receipts": _with_duplicates(
            rng, [_generate_receipt(rng, n) for n in range(250)]
        ),
        "embedding_feed": _generate_embedding_feed(rng),
        "search_probes": [
            {"probe_id": n, "symbol": symbol, "embedding": _generate_vector(rng)}
            for n, symbol in enumerate(
                (None, "BTCUSDT", "btcusdt", "😀", "never traded") * 3
            )
        ],
        "text_probes": [
            {"probe_id": n, "query_text": text}
            for n, text in enumerate(
                (None, "", " \t", "btcusdt 1", "btcusdt 1", "what?", "9" * 500)
            )
        ],
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make.make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _with_duplicates(rng: _RandomDataGenerator, rows: list[dict]) -> list[dict]:
    return rows + [rng.hot(rows) for _ in range(len(rows) // 2)]


def _generate_traced_event_id(rng: _RandomDataGenerator) -> str:
    planned_id = make.planned_id(rng.randrange(1, 40))
    return rng.hot((make.planned_id(1), planned_id, planned_id, rng.choice(EVENT_IDS)))


def _generate_trades(rng: _RandomDataGenerator) -> list[dict]:
    event_ids = (
        *EVENT_IDS,
        "",
        *map(make.planned_id, range(1, 30)),
        "loadtest-7-20260310120000-x-y",
    )
    payloads = (
        make.message(),
        make.message(x={"a.b": 1}),
        '{"a.b": null, "": [], "Price": 1e3}',
    )
    return [
        make.trade(
            event_id,
            rng.seconds(),
            rng.choice((*PRICES, "0")),
            rng.choice(("0", "0.00000001", "3", "12345.678")),
            rng.hot((*SYMBOLS, "")),
            rng.hot((0, 60, 60.000001, -2.5, 601, 3 * SECONDS_PER_DAY)),
            event_type=rng.choice(("trade",) * 9 + ("quote",)),
            source_topic=rng.choice((PUSH_TOPIC, STREAM_TOPIC)),
            raw_payload=rng.choice((*payloads, "[1]", "{", "")),
        )
        for event_id in event_ids
    ]


def _generate_minute_aggregates(rng: _RandomDataGenerator) -> list[dict]:
    keys = {(rng.hot(SYMBOLS), rng.seconds() // 60 * 60) for _ in range(90)}
    return [
        make.minute(
            symbol, start, rng.choice((0, 1, 3, 10**9)), rng.choice((*PRICES, "0"))
        )
        for symbol, start in [
            *sorted(keys),
            ("BTCUSDT", -400 * SECONDS_PER_DAY),
            ("gone", 0),
        ]
    ]


def _generate_push_body(rng: _RandomDataGenerator) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_BODIES)
    message_id = rng.hot((*(f"m{n}" for n in range(25)), "", "M1", 7, ABSENT))
    if rng.random() < 0.45:
        data = rng.choice((None, 5, "e30", "e30= ", "e3-_", "====", "", "e30="))
        return make.push_envelope("", message_id, data=data)
    return make.push_envelope(
        rng.message() or "", message_id, publishTime=rng.choice(("t", 1))
    )


def _samples(rng: _RandomDataGenerator) -> list[dict]:
    metric_names = (
        consumer.PROCESSED_TOTAL,
        consumer.ERRORS_TOTAL,
        consumer.LATEST_OFFSET,
    )
    metric_names += (
        consumer.PROCESSING_LAG,
        'a"b\\c',
        "Events_Processed_Total",
        " ",
        "",
    )
    values = (1.0, 2.0, 3.0, 4.0, -1.5, 1e-300, 1e15, math.nan, math.inf, -math.inf)
    return [
        make.sample(
            7 * n - 20, rng.hot(metric_names), rng.choice(values), rng.seconds()
        )
        for n in range(300)
    ]


def _generate_log_entry(rng: _RandomDataGenerator, log_id: int) -> dict:
    seconds, kind = rng.seconds(), rng.randrange(10)
    fields = {
        "status": rng.hot(("ok", "ok", "error", "error", "OK", "success", None, 1)),
        "event_id": rng.choice((_generate_traced_event_id(rng),) * 6 + (None, 5)),
        "symbol": rng.hot((*SYMBOLS, "", None)),
        "source_topic": rng.choice((PUSH_TOPIC, ABSENT)),
        "error_type": rng.choice(("contract", "", ABSENT)),
        "error": rng.choice(("failed", ABSENT)),
        "offset": rng.choice((3, 3.0, "3", 2**63, -(2**63), ABSENT)),
        "processing_time_ms": rng.hot(DURATIONS),
    }
    if kind < 5:
        row = make.worker_log_entry(log_id, seconds, **fields)
    elif kind < 7:
        row = make.refresh_log_entry(log_id, seconds, **fields)
    elif kind < 9:
        http = {
            "request_url": rng.hot(
                ("https://host/pubsub/push?x", "/PUBSUB/PUSH", None)
            ),
            "status": rng.hot((200, 204, 400, 499, 500, 503, None)),
            "latency": rng.hot(("0.0412s", "3s", "1.s", "12ms", "2s\n", None)),
        }
        row = make.log_entry(log_id, seconds, http_request=http)
    else:
        status_message = rng.hot(("It has completed successfully.", "failed", None))
        audit = {"method_name": "/Jobs.RunJob", "status_message": status_message}
        row = make.log_entry(log_id, seconds, REFRESH, job_audit=audit)
    text = row.get("line_text") or "plain text"
    overrides = (
        *({"resource_name": name} for name in (None, "trial", "topic-consumer")),
        *(
            {"line_text": variant}
            for variant in ("", "[]", text[:-1], f"{text}x", f" \n{text}\t")
        ),
        {
            "line_text": text.replace('"ok"', '"\\u006fk"').replace(
                '"error"', '"\\u0065rror"'
            )
        },
        {"received_at": make.at(seconds + 4 * SECONDS_PER_DAY)},
    )
    return row | (rng.choice(overrides) if rng.random() < 0.3 else {})


def _generate_batch_lines(rng: _RandomDataGenerator) -> list[dict]:
    def make_well_formed_lines(price: str) -> list[str]:
        return [make.message(make.planned_id(n), price=price) for n in range(1, 101)]

    def make_fuzzed_line(position: int) -> str:
        valid_message = make.message(make.planned_id(position, 1000))
        fuzzed_message = rng.message()
        return rng.hot(
            (
                valid_message,
                valid_message,
                fuzzed_message if isinstance(fuzzed_message, str) else "\t ",
                "",
                " ",
            )
        )

    return [
        *make.file_lines(
            1,
            [
                "",
                *make_well_formed_lines("1e10")[:5],
                " \t",
                *make_well_formed_lines("3")[5:],
            ],
        ),
        *make.file_lines(2, make_well_formed_lines("4")),
        *make.file_lines(3, ["", " "]),
        *make.file_lines(4, map(make_fuzzed_line, range(1, 200))),
        *make.file_lines(5, make_well_formed_lines("5")[:7]),
        *make.file_lines(99, make_well_formed_lines("6")[:3]),
    ]


def _generate_receipt(rng: _RandomDataGenerator, receipt_id: int) -> dict:
    return make.receipt(
        receipt_id,
        _generate_traced_event_id(rng),
        rng.seconds(),
        run_id=rng.hot((1, 2, 5, 6, 99, None)) if receipt_id else 3,
        message_id=rng.choice((f"m{receipt_id}", f"m{receipt_id}", "again", None)),
    )


def _generate_vector(rng: _RandomDataGenerator) -> list[float] | None:
    zeros = [0.0] * DIMENSIONS
    if rng.random() < 0.15:
        invalid_vectors = (
            [value, *zeros[1:]] for value in (None, math.nan, math.inf, -math.inf)
        )
        return rng.choice((None, [], [1.0], [*zeros, 1.0], *invalid_vectors))
    cluster = rng.randrange(5)
    clustered_vector = [
        4.0 * (dim % 5 == cluster) + rng.randrange(4) for dim in range(DIMENSIONS)
    ]
    return rng.hot(([1.0] * DIMENSIONS, zeros, *[clustered_vector] * 8))


def _generate_embedding_feed(rng: _RandomDataGenerator) -> list[dict]:
    return [
        make.vector_row(
            embedding_id,
            rng.hot((*EVENT_IDS[:60], "unknown", None)),
            _generate_vector(rng),
            content=rng.choice(("a trade",) * 8 + ("", None)),
        )
        for embedding_id in range(-3, 240)
    ]
