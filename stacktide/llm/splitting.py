"""Split batches of texts into dictionary-encoded pieces, so expensive work runs once per distinct piece."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stacktide.llm.arrays import (
    to_list_array,
    to_text_array,
    flatten_bytes,
    flatten_lists,
    to_python_list,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TOKENIZER_SPLIT = Split(Regex(PRE_TOKEN.pattern), "isolated")
LATIN_PRE_TOKEN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"
# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class DictEncodedPieces(NamedTuple):
    """Dictionary-encoded text pieces. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, piece_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Given one list per distinct piece, return each text's concatenated lists as values and offsets."""
        values, offsets = flatten_lists(piece_lists.take(self.codes))
        return values, offsets[self.offsets]


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for the operators, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def words(texts: pa.Array) -> DictEncodedPieces:
    """Split texts into `WORD` matches, lowercasing ASCII letters only."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return _dictionary_encode(word_lists.flatten(), word_lists.offsets.to_numpy())


def split_into_chunks(texts: pa.Array) -> DictEncodedPieces:
    """Split texts where whitespace begins, and between an ASCII letter and a full stop or comma.

    No `PRE_TOKEN` match crosses or looks past these boundaries, so chunks can be tokenized independently.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == 32) | (data - 9 < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 32) - ord("a") < 26
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_text_array(data, boundaries, pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def pre_tokens(texts: pa.Array) -> DictEncodedPieces:
    """Split texts into `PRE_TOKEN` matches. The regex only runs on distinct chunks that aren't plain Latin words."""
    chunks = split_into_chunks(texts)
    needs_split = ~pc.match_substring_regex(chunks.distinct, LATIN_PRE_TOKEN).to_numpy(
        zero_copy_only=False
    )
    plain_words = chunks.distinct.filter(~needs_split)
    chunk_pieces = [
        split_chunk(chunk)
        for chunk in to_python_list(chunks.distinct.filter(needs_split))
    ]
    piece_lists = pa.concat_arrays(
        [
            to_list_array(plain_words, np.arange(len(plain_words) + 1)),
            pa.array(chunk_pieces, pa.list_(pa.string())),
        ]
    )
    pieces = _dictionary_encode(piece_lists.flatten(), piece_lists.offsets.to_numpy())
    indices = (
        np.where(
            needs_split,
            len(plain_words) + np.cumsum(needs_split),
            np.cumsum(~needs_split),
        )
        - 1
    )
    return DictEncodedPieces(
        pieces.distinct,
        *chunks.expand(to_list_array(pieces.codes, pieces.offsets).take(indices))
    )


def split_chunk(chunk: str) -> list[str]:
    """Split one chunk into pre-tokens.

    Regex engines disagree on letters added in the newest Unicode versions. Python treats those as
    unprintable, so chunks containing them fall back to the slower engine used by `tokenizers`.
    """
    if chunk.isascii() or chunk.lstrip().isprintable():
        return PRE_TOKEN.findall(chunk)
    return [piece for piece, _ in TOKENIZER_SPLIT.pre_tokenize_str(chunk)]


def _dictionary_encode(pieces: pa.Array, offsets: np.ndarray) -> DictEncodedPieces:
    encoded = pieces.dictionary_encode()
    return DictEncodedPieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)
