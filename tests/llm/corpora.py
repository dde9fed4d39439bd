"""Small corpora for the operator tests. All text here is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.corpus import SCHEMAS

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta vi ro be da fu gé hö ji".split()

# Column names that the operators use themselves, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row found score predicted n_words kept size shard slot fingerprint component_id".split(),
    *"text_digest start length ids piece number spans blob_id level stratum _salt".split(),
    *"quality toxic sequence_id offset _other_doc_id".split(),
    "a.b",
    "two words",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, empty, blank and very long texts, ties, and duplicate IDs and rows."""
    return [
        (None, generate_text(1, 70)),
        (None, None),
        (-5, ""),
        (0, None),
        (1, " \t\r\n\x0b\x0c "),
        (2, "one"),
        (3, "Two WORDS"),
        (
            4,
            "naïve 😀 ÉCOLE\u00a0mixed\u2003 spaces\u0085 \x00 nul \x1c it's 3.14 <|endoftext|> ",
        ),
        (5, generate_text(5, 90)),
        (6, generate_text(5, 90)),
        (7, generate_text(7, 60)),
        (7, generate_text(7, 60)),
        (8, generate_text(8, 55)),
        (8, generate_text(9, 65)),
        (9, "again " * 120),
        (10, "x" * 20_000),
        (2**62, generate_text(11, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with up to 3 partitions; every third row has a null language."""
    records = [
        (
            doc_id,
            text,
            "en" if index % 3 else None,
            "web",
            None if text is None else len(text),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(records, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows: DataFrame | Sequence, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))
