"""Test helpers for writing small tables, querying them with DuckDB and comparing rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sortroom import statements
from sortroom.sources.schemas import SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = (
        ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace(":", " ")
    )
    columns = columns.replace("array<float>", "float[]")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE t ({columns.replace('timestamp', 'timestamptz')})")
        return conn.sql("FROM t").to_arrow_table().schema


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table to Parquet, leaving unspecified tables empty.

    Each row is a dict or a sequence of values for the leading columns.
    """
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = _arrow_schema(ddl)
        input_rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in input_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_table(data_dir: str, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statements.build_statement(name)).to_arrow_table()


def query_rows(data_dir: str, name: str) -> list[dict]:
    return query_table(data_dir, name).to_pylist()


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df, *columns: str) -> list[tuple]:
    """Collect the given DataFrame columns as a sorted list of tuples."""
    return sorted((tuple(row[c] for c in columns) for row in rows(df)), key=_sort_key)


def index_by_key(records: list[dict], *key: str) -> dict:
    """Index records by the key columns, asserting that each key is unique."""
    groups = group_by_key(records, *key)
    assert all(len(group) == 1 for group in groups.values())
    return {value: group[0] for value, group in groups.items()}


def group_by_key(records: list[dict], *key: str) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[
            record[key[0]] if len(key) == 1 else tuple(record[k] for k in key)
        ].append(record)
    return groups


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_is_close(a[name], b[name]) for name in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: floats within 1e-9, all other values exactly."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n  found  {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
