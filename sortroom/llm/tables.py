"""Helpers for reading corpus tables and locating the default tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sortroom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(folder, name))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
