"""Executor-side I/O for partitioned tables, with one folder per partition key (``owner``).

Spark's writer does not support custom folder names, and its reader collects all paths on the
driver. These tasks therefore access the files directly through PyArrow's file systems.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

Batches = Iterator[pa.RecordBatch]


def _iter_owner_runs(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        ends = runs.run_ends.to_pylist()
        for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield key, batch[start:end]


def write_parts(batches: Batches, root: str, layout: str, column: str) -> Batches:
    """Write batches presorted by partition key and yield each file's ``owner`` and ``path``.

    Each task attempt uses a unique file name. Files orphaned by failed attempts are never read.
    """
    fs, base_path = FileSystem.from_uri(root)
    filename = f"part-{uuid.uuid4().hex}.parquet"
    entries = []
    for key, runs in itertools.groupby(
        _iter_owner_runs(batches, column), key=itemgetter(0)
    ):
        folder, (_, first_batch) = layout.replace("{}", str(key)), next(runs)
        fs.create_dir(f"{base_path}/{folder}")
        with pq.ParquetWriter(
            f"{base_path}/{folder}/{filename}", first_batch.schema, filesystem=fs
        ) as writer:
            for batch in itertools.chain([first_batch], map(itemgetter(1), runs)):
                writer.write_batch(batch)
        entries.append({"owner": key, "path": f"{folder}/{filename}"})
    if entries:
        yield pa.RecordBatch.from_pylist(entries)


def read_parts(
    entries: Batches, root: str, schema: pa.Schema, column: str, strict: bool
) -> Batches:
    """Read the files listed in manifest entries, adding an error column (the last in ``schema``).

    An unreadable file raises if ``strict``; otherwise it yields a row with its key and the error.
    """
    fs, base_path = FileSystem.from_uri(root)
    *data_cols, error_col = schema.names
    for entry in (entry for batch in entries for entry in batch.to_pylist()):
        try:
            with fs.open_input_file(f"{base_path}/{entry['path']}") as file:
                for data_batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                    columns = [
                        *data_batch.select(data_cols).columns,
                        pa.nulls(len(data_batch), pa.string()),
                    ]
                    yield pa.record_batch(columns, names=schema.names).cast(schema)
        except (OSError, KeyError, pa.ArrowException) as error:
            message = f"{entry['path']} cannot be loaded: {error}"
            if strict:
                raise OSError(message) from error
            yield pa.RecordBatch.from_pylist(
                [{column: entry["owner"], error_col: message}], schema
            )
