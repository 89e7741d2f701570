"""Byte-level BPE encoding and decoding. Each distinct word in the corpus is encoded only once.

Pre-tokens are aggregated into a lexicon, where the BPE merges are applied. Word frequencies are
heavily skewed, so token ids are joined back in two ways: common words are broadcast, and rare words
are exploded with their positions and shuffle-joined. Each document is then reassembled by position.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    left,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from stacktide.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    to_text_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lookup_indices,
    to_python_list,
    slice_by_size,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from stacktide.llm.splitting import pre_tokens, sanitize_text
from stacktide.llm.vocabulary import get_most_frequent_words, count_pieces
from stacktide.session import materialize, staging

Ranks = Mapping[bytes, int]

MAX_COMMON_WORDS = 1 << 19
# A common-word index is encoded as a varint of at most three 7-bit groups.
VARINT_SHIFTS = np.array([0, 7, 14], np.int32)
LAYOUT_BATCH_BYTES = 2 << 20
MAX_VOCABULARY = 1 << 20


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a rank file. Each line holds a base64 token and its id, which is also its merge rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize the full `text` of each row in `docs`, returning `doc_id` and token `ids`.

    Special tokens aren't recognised. Null and empty texts produce no ids. Words are joined back on
    a hash of id and text, so null or duplicate `doc_id` values are safe. Other columns are ignored.
    `max_common_words` limits the broadcast size and does not affect the result.
    """
    if not 0 <= max_common_words < 1 << 21:
        raise ValueError("common_words must be from 0 to 2,097,151")
    spark = docs.sparkSession
    digest = md5(concat_ws(":", xxhash64("doc_id"), sanitize_text()))
    texts = docs.select(
        "doc_id", unhex(left(digest, lit(24))).alias("sequence_key"), sanitize_text()
    )
    with staging(spark, "lexicon") as stage:
        lexicon = stage(_with_token_ids(count_pieces(texts, pre_tokens), ranks))
        common_words = get_most_frequent_words(lexicon, max_common_words)
        words_bc, ids_bc = [
            spark.sparkContext.broadcast(common_words[name].combine_chunks())
            for name in ("word", "ids")
        ]
        joined = _extract_rare_words(texts, words_bc).join(lexicon, "word")
        rare_words = materialize(
            joined.select("sequence_key", "position", "ids"), "rare-words"
        )
    return _assemble_token_ids(texts, rare_words, words_bc, ids_bc)


def decode(sequences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a `decoded` column with the bytes of each row's `ids`, looked up in `tokens`.

    The token table is size-checked and broadcast, and each task looks up its flattened ids locally,
    which avoids an explode and a shuffle. Null and unknown ids are skipped, and a null list
    produces no bytes.
    """
    token_table = (
        tokens.select(col("id").cast("int"), "bytes")
        .dropna()
        .limit(MAX_VOCABULARY + 1)
        .toArrow()
    )
    if len(token_table) > MAX_VOCABULARY:
        raise ValueError(f"The token table has over {MAX_VOCABULARY} rows")
    tokens_bc = sequences.sparkSession.sparkContext.broadcast(token_table)

    # Returning the ids too lets Spark run this in the same Python worker as a preceding `encode`.
    @arrow_udf("ids array<int>, bytes binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_ids, vocab_bytes = [
            column.combine_chunks() for column in tokens_bc.value.columns
        ]
        for batch in batches:
            for ids in (
                batch[span]
                for span in slice_by_size(np.diff(batch.offsets), BATCH_BYTES // 4)
            ):
                indices = pc.index_in(ids.flatten(), vocab_ids)
                offsets = ids.offsets.to_numpy()
                data, byte_offsets = flatten_bytes(
                    vocab_bytes.take(indices).fill_null(b"")
                )
                decoded = to_text_array(
                    data, byte_offsets[offsets - offsets[0]], pa.binary()
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "bytes"])

    with_decoded = sequences.withColumn(
        "decoded", decode_batches(col("ids").cast("array<int>"))
    )
    return with_decoded.withColumns(
        {"ids": col("decoded.ids"), "decoded": col("decoded.bytes")}
    )


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build a lookup table of `id` and `bytes`, with one row per vocabulary token."""
    return spark.createDataFrame(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)})
    )


def merge(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token in O(n log n), merging adjacent pairs by lowest rank, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Parts are indexed by their start offset. An end of 0 marks a part merged into its predecessor.
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    pairs = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        if not ends[start] or ends[ends[start]] != end:
            continue
        ends[ends[start]] = 0
        ends[start], previous[end] = end, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heapq.heappush(pairs, (rank, previous[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _with_token_ids(words: DataFrame, ranks: Ranks) -> DataFrame:
    ranks_bc = words.sparkSession.sparkContext.broadcast(dict(ranks))

    @arrow_udf("array<int>")
    def encode_words(batch: pa.Array) -> pa.Array:
        return pa.array(
            [merge(word, ranks_bc.value) for word in to_python_list(batch)],
            pa.list_(pa.int32()),
        )

    return words.withColumn("ids", encode_words(col("word").cast("binary")))


def _extract_rare_words(texts: DataFrame, common_words_bc: Broadcast) -> DataFrame:
    """Return each occurrence of a word not in `common_words_bc`, with its pre-token position in the text."""

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            pieces = pre_tokens(batch["text"])
            rare_indices = np.flatnonzero(
                (lookup_indices(pieces.distinct, common_words_bc.value) < 0)[
                    pieces.codes
                ]
            )
            text_indices = np.searchsorted(pieces.offsets, rare_indices, "right") - 1
            yield pa.record_batch(
                {
                    "sequence_key": batch["sequence_key"].take(text_indices),
                    "position": (rare_indices - pieces.offsets[text_indices]).astype(
                        np.int32
                    ),
                    "word": pieces.distinct.take(pieces.codes[rare_indices]),
                }
            )

    return texts.drop("doc_id").mapInArrow(
        explode_rare_words, "sequence_key binary, position int, word string"
    )


def _assemble_token_ids(
    texts: DataFrame, rare_words: DataFrame, words_bc: Broadcast, ids_bc: Broadcast
) -> DataFrame:
    """Join each text's ordered rare-word ids to its layout, then expand the layout into token ids.

    The layout stores each pre-token's 1-based common-word index, or 0 for a rare word. It is
    shuffled instead of the text because it is a third of the size.
    """

    @arrow_udf("binary")
    def encode_layout(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in slice_texts_by_bytes(batch):
                pieces = pre_tokens(batch[span])
                data, offsets = pieces.expand(
                    _encode_varints(lookup_indices(pieces.distinct, words_bc.value) + 1)
                )
                yield to_text_array(data, offsets, pa.binary())

    @arrow_udf("array<int>")
    def expand_layout(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for layouts, rare_ids in batches:
            for span in slice_texts_by_bytes(layouts, LAYOUT_BATCH_BYTES):
                indices, offsets = _decode_varints(layouts[span])
                indices[indices == 0] = (
                    len(ids_bc.value) + 1 + np.arange(np.count_nonzero(indices == 0))
                )
                id_lookup = pa.concat_arrays(
                    [ids_bc.value, rare_ids[span].flatten().cast(ids_bc.value.type)]
                )
                token_ids, token_offsets = flatten_lists(id_lookup.take(indices - 1))
                yield to_list_array(token_ids, token_offsets[offsets])

    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_by_text = (
        rare_words.repartition("sequence_key")
        .groupBy("sequence_key")
        .agg(ordered_ids.alias("rare"))
    )
    return (
        texts.select("doc_id", "sequence_key", encode_layout("text").alias("layout"))
        .join(rare_by_text.hint("merge"), "sequence_key", "left")
        .select("doc_id", expand_layout("layout", "rare").alias("ids"))
    )


def _encode_varints(values: np.ndarray) -> pa.ListArray:
    """Encode integers as varints: 7 bits per byte, least significant first, with a high continuation bit."""
    groups = values[:, None] >> VARINT_SHIFTS
    used_mask = (groups > 0) | (VARINT_SHIFTS == 0)
    data = (groups & 127 | (groups > 127) << 7).astype(np.uint8)
    return to_list_array(data[used_mask], lengths_to_offsets(used_mask.sum(axis=1)))


def _decode_varints(layouts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(layouts)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int32)
    lengths = np.diff(ends, prepend=-1)
    for lookback in range(1, len(VARINT_SHIFTS)):
        incomplete = np.flatnonzero(lengths > lookback)
        values[incomplete] = (
            values[incomplete] << 7 | data[ends[incomplete] - lookback] & 127
        )
    return values, np.searchsorted(ends, offsets)
