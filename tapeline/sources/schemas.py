"""Schema definitions for the stored tables."""

from __future__ import annotations

MARKET_EVENTS = """
    event_id STRING, symbol STRING, event_type STRING,
    price DECIMAL(18,8), quantity DECIMAL(18,8),
    event_timestamp TIMESTAMP, ingested_at TIMESTAMP, source_topic STRING, raw_payload STRING
"""

MINUTE_AGGREGATES = """
    symbol STRING, window_start TIMESTAMP, event_count BIGINT,
    avg_price DECIMAL(18,8), total_quantity DECIMAL(18,8),
    first_event_timestamp TIMESTAMP, last_event_timestamp TIMESTAMP, updated_at TIMESTAMP
"""

TOPIC_RECORDS = """
    partition_id BIGINT, record_offset BIGINT, topic STRING,
    record_key BINARY, payload BINARY, arrived_at TIMESTAMP
"""

PUSH_REQUESTS = "request_id BIGINT, received_at TIMESTAMP, body STRING"

CONSUMER_METRICS = """
    metric_id BIGINT, metric_name STRING, metric_value DOUBLE, measured_at TIMESTAMP
"""

SERVICE_LOGS = """
    log_id BIGINT, logged_at TIMESTAMP, received_at TIMESTAMP,
    resource_type STRING, resource_name STRING, revision STRING, line_text STRING,
    http_request STRUCT<request_method: STRING, request_url: STRING, status: INT, latency: STRING>,
    job_audit STRUCT<method_name: STRING, execution_name: STRING, status_message: STRING>
"""

LOAD_RUNS = (
    "run_id BIGINT, file_name STRING, expected_size BIGINT, prefix_timestamp STRING"
)

BATCH_LINES = "run_id BIGINT, line_no BIGINT, line_text STRING"

PUBLISH_RECEIPTS = """
    receipt_id BIGINT, run_id BIGINT, event_id STRING, message_id STRING,
    published_at TIMESTAMP, error_text STRING
"""

EMBEDDINGS = """
    embedding_id BIGINT, event_id STRING, content STRING,
    embedding ARRAY<FLOAT>, created_at TIMESTAMP
"""

SEARCH_PROBES = (
    "probe_id BIGINT, query_text STRING, symbol STRING, embedding ARRAY<FLOAT>"
)

TEXT_PROBES = "probe_id BIGINT, query_text STRING"

QUARANTINE = """
    origin STRING, path STRING, partition_id BIGINT, record_offset BIGINT, request_id BIGINT,
    arrived_at TIMESTAMP, content BINARY, fault STRING, broken_fields ARRAY<STRING>
"""

TABLES = {
    "market_events": MARKET_EVENTS,
    "minute_aggregates": MINUTE_AGGREGATES,
    "topic_records": TOPIC_RECORDS,
    "push_requests": PUSH_REQUESTS,
    "consumer_metrics": CONSUMER_METRICS,
    "service_logs": SERVICE_LOGS,
    "load_runs": LOAD_RUNS,
    "batch_lines": BATCH_LINES,
    "publish_receipts": PUBLISH_RECEIPTS,
    "embedding_feed": EMBEDDINGS,
    "search_probes": SEARCH_PROBES,
    "text_probes": TEXT_PROBES,
}
