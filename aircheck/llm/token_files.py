"""Token ids stored as Parquet list columns, laid out for selective reads.

A corpus is a directory with two tables. ``documents`` has one row per document, in files sorted by ``doc_id``, with its
``shard``, its ``offset`` and ``end`` within the shard, and its ``ids``. ``shards`` holds each shard's offset in the
global token stream. Row groups and pages are small and indexed, so lookups by id or position skip unrelated data, and
metadata-only reads never scan the token ids.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircheck.llm.arrays import to_list_array, in_steps, release_memory
from aircheck.llm.frames import broadcast_if_small, stored, total
from aircheck.llm.tokenizing import Encoder

_DOCUMENTS_SCHEMA = "doc_id long, shard int, offset long, end long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_end long"


@dataclass(frozen=True)
class TokenLayout:
    """File size and encoding settings. Use dictionary encoding for text tokens and delta for mostly increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_shard: int = 256 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. With dictionary encoding off, the v2 writer delta-encodes integers."""
        uses_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "parquet.enable.dictionary": uses_dictionary,
            "parquet.writer.version": "v1" if uses_dictionary else "v2",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row lengths vary widely, so check the page size every few rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the corpus to the new directory ``path``.

    Each row is a document; null text is treated as empty. Null ids sort first, and rows with the same id are ordered by
    text. Other columns are ignored. The tokenizer file is read on the driver and broadcast.
    """
    spark = docs.sparkSession
    # Workers cache broadcast values across tasks, so each holds one tokenizer however many shards it encodes.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        offset = 0
        encoder = worker_cache["encoder"] = worker_cache.get("encoder") or Encoder(
            worker_cache["definition"]
        )
        for batch in in_steps(batches):
            ids, lengths = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), eos_id)
            lengths = lengths + 1
            ends = offset + np.cumsum(lengths)
            offset = ends[-1]
            columns = [
                batch["doc_id"],
                batch["shard"],
                ends - lengths,
                ends,
                to_list_array(ids, lengths),
            ]
            yield pa.record_batch(columns, ["doc_id", "shard", "offset", "end", "ids"])
        encoder.forget()
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    min_shards = total(texts, F.octet_length("text")) // layout.text_bytes_per_shard + 1
    sorted_texts = texts.repartitionByRange(
        max(min_shards, spark.sparkContext.defaultParallelism), "doc_id"
    )
    sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", F.spark_partition_id()
    )
    documents = stored(
        sorted_texts.mapInArrow(encode_batches, _DOCUMENTS_SCHEMA),
        f"{path}/documents",
        **layout.writer_options(),
    )
    tokenizer_broadcast.unpersist()

    shard_sizes = documents.groupBy("shard").agg(F.max("end").alias("size"))
    end = F.sum("size").over(Window.orderBy("shard"))
    stored(
        shard_sizes.select(
            "shard", (end - F.col("size")).alias("shard_start"), end.alias("shard_end")
        ),
        f"{path}/shards",
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    return _resolve_global_offsets(*_tables(spark, path))


def read_token_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like ``read_tokens``, but read only the tokens at global offsets ``[start, end)``."""
    documents, shards = _tables(spark, path)
    shards = shards.filter(
        F.least("shard_end", F.lit(end)) > F.greatest("shard_start", F.lit(start))
    )
    first, last = shards.agg(
        F.min(F.struct("shard", "shard_start")), F.max(F.struct("shard", "shard_start"))
    ).first()
    if first:
        shard = F.col("shard")
        documents = documents.filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("end") > start - first.shard_start))
            & ((shard < last.shard) | (F.col("offset") < end - last.shard_start))
        )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    with_offsets = _resolve_global_offsets(documents, shards)
    return with_offsets.select(
        "doc_id", slice_start.alias("start"), length.alias("n_tokens"), ids.alias("ids")
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_numpy(),
            )
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return stored(
        tokens.mapInArrow(
            compute_checksums, tokens.drop("ids").schema.add("ids_crc32", "long")
        )
    )


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    return documents, spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _resolve_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    start = F.col("shard_start") + F.col("offset")
    length = F.col("end") - F.col("offset")
    joined = documents.join(broadcast_if_small(shards), "shard")
    return joined.select(
        "doc_id", start.alias("start"), length.alias("n_tokens"), "ids"
    )
