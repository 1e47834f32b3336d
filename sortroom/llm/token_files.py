"""Store a tokenised corpus as Parquet files optimised for selective reads during training.

``<path>/tokens`` has one file per shard, with one row per document and its token ids in an array
column. Shards and their rows are sorted by document id. Row groups and pages are kept small and
have page indexes, so reading a few documents decodes only a few pages, and reading the lengths
skips the token ids entirely. ``<path>/shards`` stores each shard's offset in the global token
stream. It is written last, so a corpus can be read only once it is complete.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortroom.llm import buffers
from sortroom.llm.columns import sanitize_text
from sortroom.llm.text_chunks import (
    ChunkEncoder,
    read_byte_level_tokenizer,
    merge_chunks,
    token_bytes,
)

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
# With dictionary encoding disabled, Parquet v2 delta-encodes integers.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the result to a new directory.

    A null or empty text produces only ``end_id``. Every row is written: rows with duplicate ids are
    ordered by a hash of their text, and null ids sort last. Other columns are dropped. Empty input
    produces a readable, empty corpus. Texts are range-partitioned by id in a single shuffle and
    tokenised in the task that writes them.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(f"encoding must be one of {', '.join(_ENCODINGS)}")
    spark = documents.sparkSession
    buffers.set_default_arrow_batch_size(spark)
    tokenizer_config = read_byte_level_tokenizer(tokenizer_path)
    token_lengths = np.array([len(token) for token in token_bytes(tokenizer_config)])
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (json.dumps(tokenizer_config), token_lengths)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(
            batches, _make_library_encoder(*tokenizer_broadcast.value), end_id
        )

    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    layout_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        # By default, page size is checked only every 100 rows, but one row may be a whole book.
        "parquet.page.size.row.check.min": 1,
    }
    (
        shards.mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**layout_options, **_ENCODINGS[encoding])
        .parquet(f"{path}/tokens", mode="errorifexists", compression="zstd")
    )
    _shard_table(spark, path).write.parquet(f"{path}/shards", mode="errorifexists")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` skip row groups and pages, and ``ids`` is read only if it is selected.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "shard_start")
    )
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read_tokens(spark, path)
        .join(shards, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _shard_table(spark: SparkSession, path: str) -> DataFrame:
    """Build the shard index. It has one row per file, so the unpartitioned window is cheap."""
    shard_stats = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("shard_start", running_total - F.col("n_tokens"))


def _make_library_encoder(
    tokenizer_json: str, token_lengths: np.ndarray
) -> ChunkEncoder:
    """Build an encoder that merges chunks to limit costly calls, then splits ids by byte offset."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode_batch = partial(
        Tokenizer.from_str(tokenizer_json).encode_batch_fast, add_special_tokens=False
    )

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        texts, byte_offsets = merge_chunks(chunks)
        ids = np.fromiter(
            chain.from_iterable(encode_batch([text])[0].ids for text in texts), np.int32
        )
        token_offsets = np.searchsorted(
            buffers.lengths_to_offsets(token_lengths[ids]), byte_offsets
        )
        return buffers.unflatten_lists(ids, token_offsets)

    return ChunkEncoder(encode_chunks)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        ids, offsets = buffers.flatten_lists(encoder(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": buffers.unflatten_lists(ids, offsets),
            }
        )
        tokens_written += len(ids)
