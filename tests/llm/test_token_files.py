"""Tests that token files store the reference tokenizer's IDs in order and allow selective reads."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sortroom.llm import text_chunks
from sortroom.llm.tables import default_tokenizer
from sortroom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import create_corpus_df, random_words
from tests.llm.test_bpe import random_edge_case_texts
from tests.support import rows


def write(spark, input_rows, path, **options):
    write_token_files(
        create_corpus_df(spark, "documents", input_rows),
        str(path),
        default_tokenizer(),
        end_id=2,
        **options,
    )


def test_documents_are_ordered_and_contiguous_across_shards(
    large_scale_spark, tmp_path
):
    input_rows = [
        (7 * i - 900, text) for i, text in enumerate(random_edge_case_texts(600))
    ]
    input_rows += [
        (2**62, None),
        (5_000, ""),
        (5_001, "twice"),
        (5_001, "twice"),
        (None, "no id"),
    ]
    input_rows.append((5_002, "A very long text. " * 20_000))
    write(
        large_scale_spark,
        random.Random(0).sample(input_rows, len(input_rows)),
        tmp_path,
    )
    result_rows = sorted(
        rows(read_token_files(large_scale_spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    offset = 0
    sorted_input = sorted(input_rows, key=lambda row: (row[0] is None, row[0]))
    for row, (doc_id, text) in zip(result_rows, sorted_input, strict=True):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == {
            "doc_id": doc_id,
            "start": offset,
            "n_tokens": len(ids),
            "ids": ids,
        }
        offset += len(ids)
    files = sorted(tmp_path.glob("tokens/*.parquet"))
    stored_doc_ids = [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in sorted_input]


@pytest.mark.parametrize(
    ("encoding", "name"), [("dictionary", "DICTIONARY"), ("delta", "DELTA")]
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, name
):
    rng = random.Random(3)
    input_rows = [(i, " ".join(random_words(rng, 100, 50))) for i in range(1_000)]
    write(
        spark,
        input_rows,
        tmp_path,
        encoding=encoding,
        row_group_bytes=16 << 10,
        page_rows=8,
    )
    largest_file = max(
        tmp_path.glob("tokens/*.parquet"), key=lambda file: file.stat().st_size
    )
    metadata = pq.read_metadata(largest_file)
    doc_id_column, *_, ids_column = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 1 and any(
        name in enc for enc in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    filtered_df = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 77")
        .select("start", "n_tokens")
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(doc_id,77)" in plan
        and "ids:array" not in plan
        and filtered_df.count() == 1
    )


def test_existing_corpus_is_not_overwritten(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    with pytest.raises(Exception, match="already exists"):
        write(spark, [(1, "text")], tmp_path)


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(text_chunks, "_REMEMBERED_IDS", 20)
    encoder = text_chunks.ChunkEncoder(
        lambda chunks: pa.array(
            [list(chunk.encode()) for chunk in chunks], pa.list_(pa.int32())
        )
    )
    for text in random_edge_case_texts(200):
        assert encoder(pa.array([text, ""])).to_pylist() == [list(text.encode()), []]
