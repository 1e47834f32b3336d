"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """a b id key size tokens component group vector label length block doc lines count ids
position positions toxic grade severity licenses removed_lines shard offset start n _doc _lines _key
_result _salt _duplicate odd.name""".split()


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table, empty by default. Rows are tuples that may omit trailing columns."""
    folder.mkdir(exist_ok=True)
    for table_name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(table_name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def query_corpus(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return conn.sql(statement).to_arrow_table().to_pylist()


def create_corpus_df(
    spark, table_name: str, input_rows: list[tuple], **column_types: pa.DataType
):
    """Create a corpus DataFrame with extra columns to expose column name collisions."""
    columns = SCHEMAS[table_name] | column_types
    extra_columns = {
        name: pa.string() for name in CONFLICTING_COLUMNS if name not in columns
    }
    records = [
        dict(zip(columns, row)) | dict.fromkeys(extra_columns, "extra")
        for row in input_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns | extra_columns))
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate ``count`` random synthetic words."""
    digit_to_letter = str.maketrans("0123456789", "aeioubdklm")
    return [
        str(rng.randrange(vocab_size)).translate(digit_to_letter) for _ in range(count)
    ]


def smallest_reachable(node_ids, edges) -> dict[int, int]:
    components = {i: i for i in node_ids}
    converged = False
    while not converged:
        converged = True
        for a, b in edges:
            if components[a] != components[b]:
                components[a] = components[b] = min(components[a], components[b])
                converged = False
    return components
