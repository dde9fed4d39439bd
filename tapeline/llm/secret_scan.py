"""Incremental secret scanning of all text versions, scanning each distinct text once per rule.

A text's *blob id* is its SHA-256. For each blob, the ledger records which rule versions have
scanned it and their findings. A run scans only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to every row with that blob id. The ledger stores offsets,
never the secrets themselves. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline import files
from tapeline.functions.arrays import let, cumulative_sum
from tapeline.llm import spans
from tapeline.llm.corpus import sanitize_text
from tapeline.llm.staging import stage
from tapeline.operators.joins import look_up, prefilter_by_keys, salt_column
from tapeline.sources.tables import empty_table, read_parquet

_FINDINGS_TYPE = "ARRAY<STRUCT<rule_version: STRING, start: BIGINT, end: BIGINT>>"
_ENTRY_SCHEMA = (
    f"blob_id BINARY, rule_versions ARRAY<STRING>, findings {_FINDINGS_TYPE}"
)
_SECRETS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex whose group 1 captures the secret and ends the match.

    Matches are leftmost and non-overlapping; secrets shorter than ``min_length`` are dropped.
    If ``markers`` are given, every match must contain one, so texts without any are skipped.
    A finding spans the secret; with ``whole_match`` it also includes the prefix, such as a key name.
    """

    kind: str
    pattern: str
    min_length: int = 1
    markers: tuple[str, ...] = ()
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever its definition does."""
        definition = repr((self.pattern, self.min_length, self.markers))
        if self.whole_match:
            definition += " whole match"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        markers=(":", "="),
    ),
    Rule("access", r"(AKIA[A-Z0-9]{12,})", markers=("AKIA",)),
    Rule("hex", r"([0-9a-f]{32,})"),
)

# Documented formats of PEM keys, JWTs, URL passwords and common service tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----)",
        markers=("PRIVATE KEY",),
    ),
    Rule(
        "web_token",
        r"(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})",
        markers=(".eyJ",),
    ),
    Rule(
        "url_password",
        r"://[^\s:/@]*+:([^\s/@\[\]]++)(?=@)",
        min_length=4,
        markers=("://",),
    ),
    Rule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", markers=("Bearer ",)),
    Rule(
        "service_token",
        r"\b((?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,})",
        markers=("_", "xox"),
    ),
)

RULES = (*BASE_RULES, *FORMAT_RULES)

# Reports span the whole assignment, including the key name. Redaction preserves the key name.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


@dataclass(frozen=True)
class ScanLedger:
    """A ledger of scan results stored under ``path`` and queried with the current ``rules``.

    The ledger is append-only and each entry is self-contained, so interrupted or concurrent runs
    can at worst cause duplicate work.

    A null text is treated as the empty blob, which has no secrets. There is one output row per
    input row, regardless of keys or length, and duplicate rows are scanned once. Empty input yields
    empty output.
    """

    spark: SparkSession
    path: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per scan of a blob, with the ``rule_versions`` run and their ``findings``."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, _ENTRY_SCHEMA)
        return read_parquet(self.spark, self.path, _ENTRY_SCHEMA)

    def scan(self, documents: DataFrame) -> int:
        """Scan ``text`` incrementally and return the number of new (blob, rule version) pairs."""
        blobs = documents.select(_blob_id(), sanitize_text().alias("text"))
        already_scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(_array_union_agg("rule_versions").alias("seen"))
        )
        current_versions = F.lit([rule.version for rule in self.rules])
        pending = stage(
            blobs.select("blob_id")
            .distinct()
            .join(already_scanned, "blob_id", "left")
            .select(
                "blob_id",
                F.coalesce(
                    F.array_except(current_versions, "seen"), current_versions
                ).alias("rule_versions"),
            )
            .filter(F.size("rule_versions") > 0)
        )
        pair_count = pending.agg(F.sum(F.size("rule_versions"))).first()[0] or 0
        if not pair_count:
            return 0
        if files.exists(self.spark, self.path):
            blobs = prefilter_by_keys(blobs, pending.select("blob_id"))
        findings = F.concat(*map(_find_rule_matches, self.rules)).alias("findings")
        to_scan = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
        to_scan.select("blob_id", "rule_versions", findings).write.mode(
            "append"
        ).parquet(self.path)
        return pair_count

    def find_secrets(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run a scan and return each row's ``keys``, such as path and revision, and its ``secrets``.

        Each secret has a ``kind``, ``start`` and exclusive ``end``, with offsets in code points.
        Secrets are sorted by start, then by rule order. Other columns are ignored.
        """
        self.scan(documents)
        rows = stage(documents.select(_blob_id(), F.struct(*keys).alias("row")))
        return self._with_secrets(rows, salt_column("row")).select("row.*", "secrets")

    def redact(
        self,
        documents: DataFrame,
        replacement: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Run a scan and replace every secret in ``text``, preserving all rows and columns.

        Overlapping or adjacent secrets are merged before replacement. ``length_column``, if present,
        is set to the redacted text's length. Rows without secrets, including null texts, are unchanged.
        """
        self.scan(documents)
        rows = documents.select(_blob_id(), F.struct("*").alias("row"))
        redacted_text = spans.replace(
            sanitize_text("row.text"), spans.merge(F.col("secrets")), replacement
        )
        redacted = self._with_secrets(rows, salt_column("row.doc_id")).select(
            "row", F.when(F.size("secrets") > 0, redacted_text).alias("redacted")
        )
        columns = {name: F.col("row")[name] for name in documents.columns}
        for name, new_value in (
            ("text", F.col("redacted")),
            (length_column, F.length("redacted")),
        ):
            if name in columns:
                columns[name] = F.coalesce(new_value, columns[name])
        return redacted.select(*(value.alias(name) for name, value in columns.items()))

    def _with_secrets(self, rows: DataFrame, salt: Column) -> DataFrame:
        current_versions = F.lit([rule.version for rule in self.rules])
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_sort_key(finding: Column) -> Column:
            rule_idx = (
                F.array_position(current_versions, finding["rule_version"])
                .cast("int")
                .alias("rule")
            )
            return F.struct(
                finding["start"].alias("start"), rule_idx, finding["end"].alias("end")
            )

        def to_secret(finding: Column) -> Column:
            return F.struct(
                F.element_at(kinds, finding["rule"]), finding["start"], finding["end"]
            )

        current_findings = F.filter(
            F.transform(_array_union_agg("findings"), to_sort_key),
            lambda finding: finding["rule"] > 0,
        )
        secrets_by_blob = stage(
            self.entries()
            .filter(F.size("findings") > 0)
            .groupBy("blob_id")
            .agg(
                F.transform(F.sort_array(current_findings), to_secret)
                .cast(_SECRETS_TYPE)
                .alias("secrets")
            )
        )
        joined = look_up(rows, secrets_by_blob, "blob_id", salt, "left")
        return joined.withColumn(
            "secrets", F.coalesce("secrets", F.array().cast(_SECRETS_TYPE))
        )


def _blob_id() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("blob_id")


def _array_union_agg(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(array_column)))


def _find_rule_matches(rule: Rule) -> Column:
    """Return the rule's findings in ``text`` if its version is in the row's ``rule_versions``.

    Spark does not expose match offsets, so each end offset is computed as the cumulative length of
    the matches and the text between them.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def get_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, pattern, group),
            lambda capture: F.length(capture),
        )

    def with_end_offsets(match_lengths: Column) -> Column:
        deltas = F.zip_with(
            F.split(text, pattern),
            match_lengths,
            lambda gap, match_len: F.length(gap) + match_len,
        )
        return F.arrays_zip(
            cumulative_sum(deltas).alias("end"),
            match_lengths.alias("match"),
            get_group_lengths(1).alias("secret"),
        )

    def to_finding(match: Column) -> Column:
        length = match["match" if rule.whole_match else "secret"]
        return F.struct(F.lit(rule.version), match["end"] - length, match["end"])

    should_scan = F.array_contains("rule_versions", rule.version)
    if rule.markers:
        should_scan &= reduce(or_, map(text.contains, rule.markers))
    valid_matches = F.filter(
        let(get_group_lengths(0), with_end_offsets),
        lambda match: match["secret"] >= rule.min_length,
    )
    findings = F.transform(valid_matches, to_finding).cast(_FINDINGS_TYPE)
    return F.when(should_scan & text.rlike(rule.pattern), findings).otherwise(
        F.array().cast(_FINDINGS_TYPE)
    )
