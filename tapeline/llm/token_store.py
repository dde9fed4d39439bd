"""Persistent storage for a tokenized corpus, with random access by token position.

A store is a folder with two tables. ``blocks`` has one row per block and holds whole documents in
ascending ``doc_id`` order, as directly addressable codes. ``directory`` indexes the position of
each block's first token; it is written last, so a store without it is incomplete. Blocks are stored
as uncompressed Parquet, which lets Spark commit them on any file system and prune them by block id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import addressable_codes as codes
from tapeline.llm import ragged
from tapeline.llm.corpus import ROW_KEY, text_digest, select_texts
from tapeline.llm.staging import stage
from tapeline.llm.tokens import ID_TYPE, make_document_encoder
from tapeline.llm.workers import Columns, map_slices
from tapeline.operators.joins import prefilter_by_keys
from tapeline.operators.ordering import OrderedScan, total
from tapeline.session import get_parallelism
from tapeline.sources.tables import read_parquet

BLOCK_TEXT_BYTES = 2 * 1024 * 1024

_CONTENT_SCHEMA = (
    "n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_bounds ARRAY<BIGINT>, "
    f"levels ARRAY<{codes.LEVEL_TYPE}>"
)
_BLOCK_INDEX_SCHEMA = "block BIGINT, n_tokens BIGINT, start BIGINT"
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Positions are binned into chunks of this many tokens so that they can be equi-joined to blocks.
_TOKENS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_token_id: int,
        block_text_bytes: int = BLOCK_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize each text in full, append ``eos_token_id`` and write the result to a new store.

        A null or empty text is stored as just the EOS token, and a text longer than
        ``block_text_bytes`` gets its own block. Null ids sort first. Rows with duplicate ids are
        all kept, ordered by text digest. Empty input produces an empty store. Other columns are
        ignored. Writing to an existing store raises an error instead of overwriting it.
        """
        spark = documents.sparkSession
        encode = make_document_encoder(spark, tokenizer_path, eos_token_id)

        def encode_block(batch: pa.RecordBatch) -> Columns:
            ids, offsets = encode(batch["text"])
            return {
                "n_tokens": [len(ids)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "doc_bounds": [offsets],
                "levels": [[level.record() for level in codes.encode(ids)]],
            }

        sorted_texts = (
            select_texts(documents, text_digest())
            .repartitionByRange(get_parallelism(spark), *ROW_KEY)
            .sortWithinPartitions(*ROW_KEY)
        )
        # Block ids increase across and within partitions, so they preserve document order.
        blocks = map_slices(
            sorted_texts, encode_block, _CONTENT_SCHEMA, block_text_bytes
        ).select(F.monotonically_increasing_id().alias("block"), "*")
        blocks.write.options(**_FILE_OPTIONS).parquet(f"{path}/blocks")

        store = cls(spark, path)
        sizes = store.blocks().select("block", "n_tokens")
        block_index = OrderedScan.of(sizes, ["block"]).annotate(
            sizes, {"start": total("n_tokens")}
        )
        block_index.write.parquet(f"{path}/directory")
        return store

    def blocks(self) -> DataFrame:
        """Read the encoded blocks."""
        return read_parquet(
            self.spark, f"{self.path}/blocks", f"block BIGINT, {_CONTENT_SCHEMA}"
        )

    def directory(self) -> DataFrame:
        """Read the block index: each block's token count and start position."""
        return read_parquet(self.spark, f"{self.path}/directory", _BLOCK_INDEX_SCHEMA)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens``, ``ids``, ``block`` and ``offset``.

        Token ids are packed as little-endian unsigned 32-bit integers. Requires no shuffle.
        """
        schema = (
            "doc_id BIGINT, n_tokens BIGINT, ids BINARY, block BIGINT, offset BIGINT"
        )
        return map_slices(self.blocks(), _decode_documents, schema, max_bytes=0)

    def with_starts(self, df: DataFrame) -> DataFrame:
        """Replace ``block`` and ``offset`` with ``start``, the global token position."""
        joined = df.join(self.directory().select("block", "start"), "block")
        return joined.withColumn("start", F.col("start") + F.col("offset")).drop(
            "block", "offset"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping any out of range."""
        chunk_id = F.expr(f"position div {_TOKENS_PER_CHUNK}").alias("stretch")
        lookups = (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .select("*", chunk_id)
        )
        block_chunks = F.sequence(
            F.expr(f"start div {_TOKENS_PER_CHUNK}"),
            F.expr(f"(start + n_tokens - 1) div {_TOKENS_PER_CHUNK}"),
        )
        requests = stage(
            lookups.join(
                self.directory().withColumn("stretch", F.explode(block_chunks)),
                "stretch",
            )
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("block", "start")
            .agg(F.collect_list("position").alias("positions"))
        )
        pruned_blocks = prefilter_by_keys(
            self.blocks().select("block", "levels"), requests.select("block")
        )
        joined = pruned_blocks.join(requests, "block")
        return map_slices(
            joined, _decode_tokens, "position BIGINT, token_id BIGINT", max_bytes=0
        )


def _read_levels(block: pa.RecordBatch) -> list[codes.Level]:
    return [codes.Level.from_record(record) for record in block["levels"][0].as_py()]


def _decode_documents(block: pa.RecordBatch) -> Columns:
    offsets = block["doc_bounds"].flatten().to_numpy()
    ids = codes.decode_at(_read_levels(block), np.arange(offsets[-1]))
    return {
        "doc_id": block["doc_ids"].flatten(),
        "n_tokens": np.diff(offsets),
        "ids": ragged.to_blobs(ids.astype(ID_TYPE, copy=False), offsets),
        "block": pa.repeat(block["block"][0], len(offsets) - 1),
        "offset": offsets[:-1],
    }


def _decode_tokens(block: pa.RecordBatch) -> Columns:
    positions = block["positions"].flatten().to_numpy()
    ids = codes.decode_at(_read_levels(block), positions - block["start"][0].as_py())
    return {"position": positions, "token_id": ids}
