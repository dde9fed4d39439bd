"""Skew-resistant joins that choose whether to broadcast based on measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.ordering import OrderedScan, greatest, least

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 24
_NUM_SALTS = 1024
# Stored as a table of 64-bit words, a Bloom filter of this size fits the broadcast limit. Its
# false positive rate is about 1% with three million keys.
_BLOOM_FILTER_WORDS = 1 << 19
_BLOOM_FILTER_BITS_PER_KEY = 4


def broadcast_size(rows: DataFrame) -> Column:
    """Build an aggregate that estimates total size in bytes, including variable-length columns."""
    size_exprs = [str(_BYTES_PER_FIELD * len(rows.columns))]
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"octet_length({name})")
        elif data_type.startswith("array"):
            size_exprs.append(
                f"octet_length(to_json({name})) + {_BYTES_PER_FIELD} * size({name})"
            )
    row_bytes = " + ".join(f"coalesce({size}, 0)" for size in size_exprs)
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def fits_broadcast(rows: DataFrame, size: int | None = None) -> bool:
    """Check whether ``rows`` fits the broadcast limit, computing ``size`` if it is not given."""
    if size is None:
        size = rows.agg(broadcast_size(rows)).first()[0]
    return size <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows, size) else rows


def semi_join(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join to the distinct ``filter_keys``, avoiding a shuffle if they can be broadcast."""
    return rows.join(broadcast_if_small(filter_keys), filter_keys.columns, "left_semi")


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter rows by ``filter_keys`` if the keys can be broadcast; otherwise return all rows.

    Use this to avoid a shuffle join before a step whose result is unaffected by extra rows.
    """
    if not fits_broadcast(filter_keys):
        return rows
    return rows.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")


def anti_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Return rows whose key is not in ``stored``.

    Keys must be unique. ``rows`` is read several times.
    """
    stored_keys = prefilter_stored_keys(stored, rows.select(*keys), key_bytes)
    return rows.join(stored_keys, list(keys), "left_anti").select(*rows.columns)


def prefilter_stored_keys(
    stored: DataFrame, offered: DataFrame, key_bytes: int | None = None
) -> DataFrame:
    """Prefilter a large table's unique keys for a join, keeping at least those in ``offered``.

    The stored keys are scanned but never shuffled in full. If ``offered`` fits the broadcast
    limit the filter is exact; otherwise a Bloom filter is used. ``key_bytes`` is the size of
    ``offered``, if known. Increasing keys, such as offsets and dates, are also restricted to the
    min/max range of ``offered``, which lets the scan skip older files.
    """
    stored_keys = stored.select(*offered.columns)
    for name in (
        name for name, data_type in offered.dtypes if data_type in ("bigint", "date")
    ):
        lower_bound, upper_bound = (
            offered.agg(agg_fn(name)).scalar() for agg_fn in (F.min, F.max)
        )
        stored_keys = stored_keys.filter(
            (F.col(name) >= lower_bound) & (F.col(name) <= upper_bound)
        )
    if fits_broadcast(offered, key_bytes):
        return F.broadcast(
            stored_keys.join(F.broadcast(offered), offered.columns, "left_semi")
        )
    return bloom_filter_by_keys(stored_keys, offered)


def bloom_filter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter built from ``filter_keys`` without shuffling ``rows``.

    Supports any number of keys. The result may include false positives.
    """
    key_hash = f"xxhash64({', '.join(filter_keys.columns)})"
    word_index = F.expr(f"pmod({key_hash} >> 32, {_BLOOM_FILTER_WORDS})")
    bit_exprs = (
        f"(1L << int({key_hash} >> {6 * i} & 63))"
        for i in range(_BLOOM_FILTER_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probe_rows = rows.withColumns({"_probe": word_index, "_mask": mask})
    might_contain = F.expr("_probe = _word AND _bits & _mask = _mask")
    return probe_rows.join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    ).select(*rows.columns)


def salt_column(column: str) -> Column:
    """Derive a salt from a column that varies within a hot key. Deterministic on task retries."""
    return F.pmod(F.hash(column), F.lit(_NUM_SALTS))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with unique keys, salting the join key to reduce skew.

    Each lookup row is replicated only for the salt values that occur with its key.
    """
    salted_rows = rows.withColumn("_salt", salt)
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, falling back to ``salted_join``."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt, how)


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    row_time_col: str,
    candidate_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest candidate with the same key at or before the row's time.

    If ``forward`` is set, match the earliest candidate at or after that time. Unmatched rows get
    nulls. Both sides are unioned into one ordered scan, which avoids a per-key cross product and
    splits hot keys by time. Candidate timestamps should be unique per key. Both sides are read
    more than once and should be cheap to scan.
    """
    value_cols = [
        name for name in candidates.columns if name not in (key, candidate_time_col)
    ]
    left = rows.withColumns(
        {
            "_time": F.col(row_time_col),
            "_side": F.lit(0),
            "_spread": F.hash(*rows.columns),
        }
    )
    right = candidates.select(
        key,
        F.col(candidate_time_col).alias("_time"),
        F.lit(1 if forward else -1).alias("_side"),
        F.struct(candidate_time_col, *value_cols).alias("_offer"),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    scan = OrderedScan.of(
        timeline, ["_time", "_side", "_spread"], by=[key], descending=forward
    )
    nearest = least("_offer") if forward else greatest("_offer")
    matched = scan.annotate(timeline, {"_match": nearest}).filter("_side = 0")
    return matched.select(*rows.columns, "_match.*")
