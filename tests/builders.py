"""Test helpers and row builders with valid defaults. All data built here is synthetic."""

from __future__ import annotations

import base64
import io
import json
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapeline.functions.contract import PUSH_TOPIC, STREAM_TOPIC
from tapeline.operators.logs import REFRESH, WORKER, Service
from tapeline.sources.schemas import TABLES
from tapeline.sources.tables import to_struct_type

START = datetime(2026, 3, 10, 12, tzinfo=UTC)

# Sentinel value that omits a field from the serialized JSON.
ABSENT = object()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(to_struct_type(TABLES.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected.sort(*selected.columns).toArrow().to_pylist()
    ]


def read_lines(directory: str) -> list[str]:
    """Read the lines of all Spark text part files under a directory, recursively."""
    parts = sorted(Path(directory).rglob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def read_json_lines(directory: str) -> list[dict]:
    return [json.loads(line) for line in read_lines(directory)]


def read_report(directory: str) -> dict:
    """Parse the part files under a directory as a single JSON document."""
    return json.loads("\n".join(read_lines(directory)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each node's input columns."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through a shuffle."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


class Crash(Exception):
    """Simulated job failure."""


def crash(*_, **__) -> None:
    raise Crash


def _to_json(fields: dict) -> str:
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def message(event_id: object = "e1", **overrides: object) -> str:
    defaults = {
        "schema_version": "1.0",
        "event_id": event_id,
        "symbol": "BTCUSDT",
        "event_type": "trade",
        "price": "100.5",
        "quantity": "2",
        "event_timestamp": START.isoformat(),
    }
    return _to_json(defaults | overrides)


def _as_bytes(payload: str | bytes | None) -> bytes | None:
    return payload.encode() if isinstance(payload, str) else payload


def record(
    offset: int, payload: str | bytes | None, seconds: float = 0, partition: int = 0
) -> dict:
    return {
        "partition_id": partition,
        "record_offset": offset,
        "topic": STREAM_TOPIC,
        "payload": _as_bytes(payload),
        "arrived_at": at(seconds),
    }


def push_envelope(
    payload: str | bytes, message_id: object = "m1", **overrides: object
) -> str:
    fields = {
        "data": base64.b64encode(_as_bytes(payload)).decode(),
        "messageId": message_id,
    }
    return f'{{"message": {_to_json(fields | overrides)}, "subscription": "trades"}}'


def push_request(request_id: int, body: str | None, seconds: float = 0) -> dict:
    return {"request_id": request_id, "received_at": at(seconds), "body": body}


def trade(
    event_id: str,
    seconds: float = 0,
    price: str = "100",
    quantity: str = "1",
    symbol: str = "BTCUSDT",
    lag: float = 1,
    **overrides: object,
) -> dict:
    return {
        "event_id": event_id,
        "symbol": symbol,
        "event_type": "trade",
        "price": Decimal(price),
        "quantity": Decimal(quantity),
        "event_timestamp": at(seconds),
        "ingested_at": at(seconds + lag),
        "source_topic": PUSH_TOPIC,
        "raw_payload": message(event_id),
    } | overrides


def minute(symbol: str, seconds: float, count: int = 1, price: str = "50") -> dict:
    time_columns = (
        "window_start",
        "first_event_timestamp",
        "last_event_timestamp",
        "updated_at",
    )
    return dict.fromkeys(time_columns, at(seconds)) | {
        "symbol": symbol,
        "event_count": count,
        "avg_price": Decimal(price),
        "total_quantity": Decimal(count),
    }


def sample(metric_id: int, name: str, value: float, seconds: float = 0) -> dict:
    return {
        "metric_id": metric_id,
        "metric_name": name,
        "metric_value": value,
        "measured_at": at(seconds),
    }


def log_entry(
    log_id: int, seconds: float, service: Service = WORKER, **columns: object
) -> dict:
    return {
        "log_id": log_id,
        "logged_at": at(seconds),
        "received_at": at(seconds + 1),
        "resource_type": service.resource_type,
        "resource_name": service.name,
    } | columns


def _service_log_entry(
    service: Service, log_id: int, seconds: float, fields: dict
) -> dict:
    defaults = {"service": service.name, "operation": service.operation, "status": "ok"}
    return log_entry(log_id, seconds, service, line_text=_to_json(defaults | fields))


def worker_log_entry(log_id: int, seconds: float = 0, **fields: object) -> dict:
    return _service_log_entry(WORKER, log_id, seconds, fields)


def refresh_log_entry(log_id: int, seconds: float = 0, **fields: object) -> dict:
    return _service_log_entry(REFRESH, log_id, seconds, fields)


def run(run_id: int, size: int = 100, stamp: str = "20260310120000") -> dict:
    return {
        "run_id": run_id,
        "file_name": f"events-{run_id}.jsonl",
        "expected_size": size,
        "prefix_timestamp": stamp,
    }


def planned_id(position: int, size: int = 100, stamp: str = "20260310120000") -> str:
    return f"loadtest-{size}-{stamp}-{position:05d}"


def file_lines(run_id: int, texts: Iterable[str]) -> list[dict]:
    return [
        {"run_id": run_id, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]


def receipt(
    receipt_id: int, event_id: str, seconds: float = 0, **overrides: object
) -> dict:
    return {
        "receipt_id": receipt_id,
        "run_id": 1,
        "event_id": event_id,
        "message_id": f"m{receipt_id}",
        "published_at": at(seconds),
    } | overrides


def vector_row(
    embedding_id: int, event_id: str | None, embedding: list | None, **overrides
) -> dict:
    return {
        "embedding_id": embedding_id,
        "event_id": event_id,
        "content": "a trade",
        "embedding": embedding,
        "created_at": START,
    } | overrides
