"""Queries that run each operator on its full table with production settings and report digests.

A digest is a count or checksum of an operator's actual output, small enough to compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    decontamination,
    extraction,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from tapeline.llm.corpus import assign_fold, read_corpus, sanitize_text
from tapeline.llm.staging import stage
from tapeline.llm.token_store import TokenStore
from tapeline.llm.tokens import tokenizer_path
from tapeline.workspace import create_scratch_folder

END_ID = 2
SEQUENCE_LENGTH = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
PASSAGE_WORDS = 35
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 24
NEAR_DUPLICATE_CONFIG = simhash.SimHash(shingle_words=3, max_distance=2, seed=42)


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    documents = read_corpus(spark, data_dir, "documents")
    vocabulary_path = tokenizer_path(PACKING_VOCABULARY)
    pieces = packing.tokenize_and_split(
        documents, vocabulary_path, END_ID, SEQUENCE_LENGTH
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in benchmark items."""
    contamination = decontamination.find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept under its language's cutoffs."""
    evaluated = quality.evaluate_quality(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return a digest of each document's remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def _is_held_out() -> Column:
    return assign_fold("doc_id", 4) == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a quarter for testing."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_corpus(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    score = toxicity_model(spark, data_dir).score(spark)
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write all documents to a token store in ``out``, read them back and return their digests."""
    store = TokenStore.write(
        read_corpus(spark, data_dir, "documents"),
        out or create_scratch_folder(spark, "tokens").path,
        tokenizer_path(STORE_VOCABULARY),
        END_ID,
    )
    digests = store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return store.with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Given an existing ``ledger``, scan only new texts.

    The span of an assignment runs from its name to the end of its value.
    """
    scan_ledger = secret_scan.ScanLedger(
        spark, ledger or new_ledger_path(spark), secret_scan.REPORT_RULES
    )
    findings = scan_ledger.find_secrets(read_corpus(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", *(secret[field] for field in fields)),
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def new_ledger_path(spark: SparkSession) -> str:
    """Return a temporary path for a secret scan ledger, valid for the lifetime of this process."""
    return f"{create_scratch_folder(spark, 'secrets').path}/ledger"


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    doc_metadata = stage(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            sharding.stored_size().alias("size"),
            F.crc32(sanitize_text().cast("binary")).alias("text_crc32"),
            F.unhex(_sha256(sanitize_text())).alias("content"),
        )
    )
    edges = sharding.build_group_edges(doc_metadata, "content")
    assignments = sharding.assign_shards(
        doc_metadata.drop("content"),
        edges,
        F.col("size"),
        sharding.BalanceConfig(NUM_SHARDS),
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    groups = simhash.find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")
