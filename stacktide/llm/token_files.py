"""Store token ids as independent zstandard frames, with random access to individual documents.

Files use the zstandard seekable format, so `zstd -d` decompresses one to the raw stream of ids:

    one frame per document   its token ids, as little-endian unsigned integers
    a skippable frame        bytes per token id (uint8), doc_ids (int64), their null flags (uint8)
    the seek table           per frame: compressed size, decompressed size, low 32 bits of the XXH64
                             of the decompressed data
    the seek table footer    frame count, checksum flag, magic number

The `manifest` Parquet table in the same directory lists the files in order. Each task attempt uses
unique file names, and only files from attempts that Spark commits are listed, so executor loss or a
task retry leaves at worst orphan files that are never read.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path
from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from stacktide.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    to_text_array,
    flatten_lists,
    lengths_to_offsets,
    to_python_list,
    slice_by_size,
    rebatch_by_text_bytes,
)
from stacktide.llm.memo import MemoCache, cache_per_worker
from stacktide.llm.splitting import split_into_chunks, sanitize_text
from stacktide.session import staging
from stacktide.sources.paths import to_arrow_uri, exists

FILE_BYTES = 128 << 20
FILE_DOCUMENTS = 500_000
CHUNKS_PER_CALL = 256

# Magic numbers and record layouts of the seekable format.
DOC_IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
ENTRY = "<III"
FOOTER = "<IBI"

FILES = "file string, part int, serial int, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int,
    by_word: bool = False,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write the token ids in ascending `doc_id` order.

    `path` must not exist and must be accessible to both Spark and PyArrow. No rows are dropped: null
    or empty texts are written as just `eos_id`, null doc_ids sort first, and duplicate doc_ids are
    ordered deterministically. Empty input produces an empty manifest.

    `by_word` encodes each distinct word once per worker, which is several times faster. It is valid
    for tokenizers that split before whitespace and punctuation and add no prefix space.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    folder = to_arrow_uri(spark, path)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    id_dtype = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    get_cache = cache_per_worker(
        spark, lambda: MemoCache(partial(_encode_chunks, tokenizer_bc.value))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(
            batches,
            tokenizer_bc.value,
            id_dtype.type(eos_id),
            get_cache() if by_word else None,
        )
        for serial, first_doc in zip(count(), documents):
            yield _write_file(folder, serial, chain([first_doc], documents), file_bytes)

    sort_cols = ["doc_id", "text_hash"]
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), sanitize_text()
    )
    with staging(spark, "token-files") as stage:
        manifest = stage(
            texts.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(write_partition, FILES)
        )
        # The unpartitioned window is safe because there is only one small row per file.
        start = F.sum("n_tokens").over(Window.orderBy("part", "serial")) - col(
            "n_tokens"
        )
        manifest.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `ids` and `start`, its offset in the overall token stream.

    If `doc_ids` is given, only those documents' frames are read; unknown ids are ignored. If `packed`
    is set, `ids` is a binary column of little-endian uint32 values instead of an array. A corrupt
    frame or seek table fails the job.
    """
    folder = to_arrow_uri(spark, path)
    manifest = spark.read.schema(f"{FILES}, start bigint").parquet(f"{path}/manifest")
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)
    if requested_ids is not None:
        manifest = manifest.dropna(subset="first_doc_id")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or np.any(
                (entry["first_doc_id"] <= requested_ids)
                & (requested_ids <= entry["last_doc_id"])
            ):
                with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                    yield from TokenFile(source).batches(
                        requested_ids, entry["start"], packed
                    )

    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - calcsize(FOOTER)
        num_frames, flags, magic = unpack(
            FOOTER, source.read_at(calcsize(FOOTER), table_end)
        )
        table_start = table_end - num_frames * calcsize(ENTRY)
        if (magic, flags) != (FOOTER_MAGIC, HAS_CHECKSUMS) or table_start < 0:
            raise ValueError("The token file has no seek table")
        seek_table = np.frombuffer(
            source.read_at(num_frames * calcsize(ENTRY), table_start), "<u4"
        )
        self._sizes, decompressed_sizes, self._checksums = (
            seek_table.astype(np.int64).reshape(num_frames, 3).T
        )
        self._offsets = lengths_to_offsets(self._sizes)
        if self._offsets[-1] + calcsize(SKIPPABLE_HEADER) != table_start:
            raise ValueError("The seek table doesn't match the token file")
        doc_index = self._frame(num_frames - 1)[calcsize(SKIPPABLE_HEADER) :]
        num_docs = num_frames - 1
        self._id_type = np.dtype(f"<u{doc_index[0]}")
        self._doc_ids = np.frombuffer(doc_index[1:], "<i8", num_docs)
        self._is_null = np.frombuffer(doc_index[-num_docs:], bool)
        self._lengths = decompressed_sizes[:-1] // self._id_type.itemsize

    def batches(
        self, wanted: np.ndarray | None, start: int, packed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches for the doc_ids in `wanted` (all if None). `start` is the file's base token offset."""
        selected_frames = np.arange(len(self._doc_ids))
        if wanted is not None:
            selected_frames = selected_frames[
                np.isin(self._doc_ids, wanted) & ~self._is_null
            ]
        token_offsets = start + lengths_to_offsets(self._lengths)
        for span in slice_by_size(self._lengths[selected_frames], BATCH_BYTES // 4):
            frame_indices = selected_frames[span]
            values = np.frombuffer(
                b"".join(map(self._plain, frame_indices.tolist())), self._id_type
            ).astype("<i4")
            offsets = lengths_to_offsets(self._lengths[frame_indices])
            ids = (
                to_text_array(values, 4 * offsets, pa.binary())
                if packed
                else to_list_array(values, offsets)
            )
            doc_ids = pa.array(
                self._doc_ids[frame_indices], mask=self._is_null[frame_indices]
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": token_offsets[frame_indices], "ids": ids}
            )

    def _frame(self, frame_index: int) -> bytes:
        return self._source.read_at(
            self._sizes[frame_index], self._offsets[frame_index]
        )

    def _plain(self, frame_index: int) -> bytes:
        decompressed = self._decompressor.decompress(self._frame(frame_index))
        if _checksum(decompressed) != self._checksums[frame_index]:
            raise ValueError(
                f"Frame {frame_index} of the token file fails its checksum"
            )
        return decompressed


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    eos_id: np.unsignedinteger,
    cache: MemoCache | None,
) -> Iterator[Document]:
    for batch in rebatch_by_text_bytes(batches):
        if cache:
            chunks = split_into_chunks(batch["text"])
            ids, offsets = chunks.expand(cache(chunks.distinct))
        else:
            texts = to_python_list(batch["text"])
            id_lists = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            ids, offsets = flatten_lists(pa.array(id_lists, pa.list_(pa.int32())))
        ids_with_eos = np.insert(ids.astype(eos_id.dtype), offsets[1:], eos_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(batch))),
        )


def _encode_chunks(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Return each text's token ids, batching texts as one pre-tokenized input to amortize call overhead."""
    ids, lengths = [], []
    for start in range(0, len(texts), CHUNKS_PER_CALL):
        batch = texts[start : start + CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        ).tolist()
    return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _write_file(
    folder: str, serial: int, documents: Iterator[Document], file_bytes: int
) -> pa.RecordBatch:
    """Write `documents` until the file reaches its size or document limit, and return its manifest row."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{serial:04d}-{uuid.uuid4().hex}.zst"
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(root)
    compressor = zstandard.ZstdCompressor(level=1)
    seek_table = bytearray()
    doc_ids = []
    num_tokens = 0
    with file_system.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=BATCH_BYTES
    ) as sink:
        for doc_id, ids in documents:
            seek_table += pack(
                ENTRY, sink.write(compressor.compress(ids)), ids.nbytes, _checksum(ids)
            )
            doc_ids.append(doc_id)
            num_tokens += len(ids)
            if sink.tell() >= file_bytes or len(doc_ids) == FILE_DOCUMENTS:
                break
        doc_id_bytes = np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
        doc_index = (
            bytes([ids.itemsize])
            + doc_id_bytes
            + bytes(doc_id is None for doc_id in doc_ids)
        )
        seek_table += pack(
            ENTRY,
            sink.write(_pack_skippable_frame(DOC_IDS_MAGIC, doc_index)),
            0,
            _checksum(b""),
        )
        seek_table += pack(FOOTER, len(doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        sink.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table))
    first_doc_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return pa.record_batch(
        {
            "file": [file_name],
            "part": pa.array([partition_id], pa.int32()),
            "serial": pa.array([serial], pa.int32()),
            "first_doc_id": pa.array([first_doc_id], pa.int64()),
            "last_doc_id": pa.array(doc_ids[-1:], pa.int64()),
            "n_tokens": [num_tokens],
        }
    )


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(data: bytes | np.ndarray) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
