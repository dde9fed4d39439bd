"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless
of name. Null text is treated as empty, a null id is a valid id, long texts are not truncated, and
empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    decontamination,
    packing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from tapeline.llm.corpus import read_corpus
from tapeline.llm.staging import RollingCheckpoint
from tapeline.llm.tokens import tokenizer_path
from tapeline.session import build_session
from tapeline.workspace import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the corpus labels.

    Duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.deduplicate_documents(docs, queries.NEAR_DUPLICATE_CONFIG)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which benchmark passages make up at least 5% of the text."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    ledger = secret_scan.ScanLedger(spark, queries.new_ledger_path(spark))
    return ledger.redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents, returning each piece's token ids, checksum and sequence position."""
    vocab_path = tokenizer_path(queries.PACKING_VOCABULARY)
    pieces_df = packing.tokenize_and_split(
        docs, vocab_path, queries.END_ID, queries.SEQUENCE_LENGTH
    )
    packed_df = packing.pack_pieces(pieces_df, queries.SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage_fn in STAGES:
        with scratch_scope():
            docs = checkpoint.advance(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training data."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
