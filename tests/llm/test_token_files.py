"""Tests for token file round trips and compatibility with external readers."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from stacktide.llm import queries, token_files
from stacktide.llm.tables import resolve_tokenizer_path
from stacktide.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import documents, library_tokenizer, make_edge_case_rows
from tests.support import assert_same_rows, read_rows, sample_dir, collect_sorted_tuples

SAMPLE_DOCS = [(1, "first text"), (2, "second text"), (3, "third text")]


def encode_with_end_token(text: str | None, end_id: int = 2) -> list[int]:
    return library_tokenizer(queries.FILE_TOKENIZER).encode(
        text or "", add_special_tokens=False
    ).ids + [end_id]


@pytest.fixture
def write(spark, tmp_path):
    def write_rows(rows, end_id=2, **options) -> str:
        path = str(tmp_path / "token files")
        write_token_files(
            documents(spark, rows),
            path,
            resolve_tokenizer_path(queries.FILE_TOKENIZER),
            end_id,
            **options,
        )
        return path

    return write_rows


@pytest.mark.parametrize(
    "by_word, end_id, id_type", [(True, 2, "<u2"), (False, 70_000, "<u4")]
)
def test_edge_case_rows_round_trip_in_order(spark, write, by_word, end_id, id_type):
    path = write(make_edge_case_rows(), end_id, by_word=by_word, file_bytes=40)
    table = read_token_files(spark, path).toArrow().sort_by("start")
    expected = [
        {"doc_id": doc_id, "ids": encode_with_end_token(text, end_id)}
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(table.drop("start"), expected)
    doc_ids, offsets, token_ids = table.to_pydict().values()
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert offsets == np.cumsum([0, *map(len, token_ids[:-1])]).tolist()

    files = sorted(Path(path).glob("*.zst"))
    frames = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(frames, read_across_frames=True)
        .read()
    )
    assert len(files) > 3 and np.frombuffer(decompressed, id_type).tolist() == sum(
        token_ids, []
    )


def test_only_requested_frames_are_read_and_validated(spark, write):
    path = write(SAMPLE_DOCS)
    first_file = min(Path(path).glob("*.zst"))
    # Deliberately corrupt a token ID in the first document.
    corrupted = bytearray(first_file.read_bytes())
    corrupted[
        corrupted.index(
            np.array(encode_with_end_token(SAMPLE_DOCS[0][1]), "<u2").tobytes()
        )
    ] ^= 1
    first_file.write_bytes(corrupted)
    assert collect_sorted_tuples(read_token_files(spark, path, [2, 99])) == [
        (2, 3, encode_with_end_token("second text"))
    ]
    with pytest.raises(ValueError, match="checksum"):
        list(TokenFile(pa.BufferReader(corrupted)).batches(None, 0, packed=False))
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(pa.BufferReader(corrupted[:-1]))


def test_files_from_failed_task_attempts_are_ignored(spark, write, monkeypatch):
    write_file = token_files._write_file

    def write_then_fail_first_attempt(*args):
        result = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return result

    monkeypatch.setattr(token_files, "_write_file", write_then_fail_first_attempt)
    assert collect_sorted_tuples(
        read_token_files(spark, write(SAMPLE_DOCS)), "doc_id", "start"
    ) == [(1, 0), (2, 3), (3, 6)]


def test_empty_table_round_trips_and_existing_path_is_rejected(spark, write):
    assert read_token_files(spark, write([])).collect() == []
    with pytest.raises(FileExistsError):
        write(SAMPLE_DOCS)


def test_query_indexes_sample_corpus(spark):
    data_dir = sample_dir("sf0.001")
    expected = []
    offset = 0
    for row in sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        token_ids = encode_with_end_token(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert collect_sorted_tuples(queries.token_file_index(spark, data_dir)) == expected
