"""Exact byte-level BPE token counts for every prefix of a text.

A token sequence is a valid BPE encoding if and only if every adjacent pair in it is. The encoding
of a prefix is therefore the encoding of a shorter prefix plus the one token that forms a valid pair
with its last token, so a single left-to-right pass computes all counts. The column functions below
then implement truncation and token budget queries as lookups in the stored column.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from stacktide.llm.arrays import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from stacktide.llm.memo import MemoCache, cache_per_worker
from stacktide.llm.splitting import split_into_chunks, split_chunk, sanitize_text

MAX_CACHED_PAIRS = 400_000
SPACE = regex.compile(r"\s")
# Contractions that split into two pre-tokens when a prefix ends after their second character.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate(sorted({*range(0x100)} - PRINTABLE_BYTES))
}


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add a `prefix_counts` column whose element `i` is the token count of the first `i + 1` characters.

    Each prefix is counted as if encoded on its own, without BOS or EOS tokens. A special token
    counts as one token once the prefix contains all of it. Null and empty texts yield an empty array.
    No shuffle is needed, and task memory is proportional to the task's longest text.
    """
    get_counter = cache_per_worker(
        docs.sparkSession,
        partial(PrefixCounter, _load_byte_level_definition(tokenizer_path)),
    )

    @arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slice_texts_by_bytes(texts):
                yield get_counter().of_texts(texts[span])

    return docs.withColumn("prefix_counts", prefix_counts(sanitize_text(text_col)))


def token_count(counts: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(counts, size(counts))


def tokens_in_prefix(counts: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most `max_chars` characters."""
    return zeroifnull(
        get(counts, least(lit(max_chars).cast("int"), size(counts)) - 1)
    ).cast("long")


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits in `budget` tokens.

    Counts can decrease when a word is completed, so a shorter prefix may still exceed the budget.
    """
    lengths_within_budget = transform(
        counts, lambda num_tokens, index: when(num_tokens <= budget, index + 1)
    )
    return zeroifnull(array_max(lengths_within_budget))


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Return the longest prefix of `text` that encodes to at most `budget` tokens."""
    return left(text, longest_prefix(counts, budget))


class PrefixCounter:
    """Counts tokens for every byte prefix, once per distinct chunk, and keeps the counts at character boundaries."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._fits = _TokenPairValidator(tokenizer.model)
        self._remembered = MemoCache(self._of_chunks)

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix counts, offsetting each chunk's counts by the total of the preceding chunks."""
        chunks = split_into_chunks(texts)
        chunk_counts, chunk_offsets = flatten_lists(
            self._remembered(chunks.distinct).take(chunks.codes)
        )
        running_totals = lengths_to_offsets(chunk_counts[chunk_offsets[1:] - 1])
        base_counts = running_totals[:-1] - np.repeat(
            running_totals[chunks.offsets[:-1]], np.diff(chunks.offsets)
        )
        counts = chunk_counts + np.repeat(
            base_counts.astype(np.int32), np.diff(chunk_offsets)
        )
        is_char_end = np.roll(flatten_bytes(texts)[0] & 0xC0 != 0x80, -1)
        return to_list_array(
            counts[is_char_end], lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        )

    def _of_chunks(self, chunks: list[str]) -> pa.ListArray:
        counts = [self._of_chunk(chunk) for chunk in chunks]
        return to_list_array(
            np.fromiter(chain.from_iterable(counts), np.int32),
            lengths_to_offsets([*map(len, counts)]),
        )

    def _of_chunk(self, chunk: str) -> list[int]:
        if chunk.isascii() and chunk.removeprefix(" ").isalpha():
            return self._of_pre_token(chunk, 0)
        *parts, remainder = self._special.split(chunk)
        counts = [0]
        for ordinary_text, special_token in zip(parts[::2], parts[1::2]):
            counts += self._of_ordinary(ordinary_text + special_token, counts[-1])
            counts[-1] = counts[-1 - len(special_token.encode())] + 1
        return counts[1:] + self._of_ordinary(remainder, counts[-1])

    def _of_ordinary(self, text: str, base_count: int) -> list[int]:
        counts = []
        prev_pre_token = ""
        prev_base_count = base_count
        for pre_token in split_chunk(text):
            pre_token_counts = self._of_pre_token(pre_token, base_count)
            end_count = pre_token_counts[-1]
            if pre_token in LONG_CONTRACTIONS:
                pre_token_counts[1] = base_count + 2
            elif SPACE.match(prev_pre_token[-1:]) and SPACE.match(pre_token):
                # When a prefix ends in this whitespace run, the whole run is a single pre-token.
                pre_token_counts[len(pre_token[0].encode()) - 1] = self._of_pre_token(
                    prev_pre_token + pre_token[0], prev_base_count
                )[-1]
            counts += pre_token_counts
            prev_pre_token = pre_token
            prev_base_count = base_count
            base_count = end_count
        return counts

    def _of_pre_token(self, pre_token: str, base_count: int) -> list[int]:
        symbols = pre_token.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        is_valid_pair = self._fits
        last_tokens, counts = [""], [base_count]
        for end in range(1, len(symbols) + 1):
            start = end - 1
            while not is_valid_pair[last_tokens[start], token := symbols[start:end]]:
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]


class _TokenPairValidator(dict):
    """Caches whether BPE encodes two concatenated strings as exactly those tokens. The first may be empty."""

    def __init__(self, model):
        self._model = model

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        in_vocab = self._model.token_to_id(pair[1]) is not None
        tokens = self._model.tokenize("".join(pair)) if in_vocab else []
        self[pair] = [token.value for token in tokens] == [
            part for part in pair if part
        ]
        return self[pair]


def _load_byte_level_definition(path: str | Path) -> str:
    """Read a tokenizer's JSON and validate that `PrefixCounter` supports its pre-tokenization and merge settings."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, unsupported_options),
        *[
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ],
        *[
            not regex.fullmatch(r"[<\[][^\s.,]+", token["content"])
            for token in added_tokens
        ],
    ]
    if any(violations):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    return tokenizer_json
