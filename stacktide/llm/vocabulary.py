"""Exact word counts for a corpus, and top-k selection of the most frequent words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from stacktide.llm.arrays import rebatch_by_text_bytes
from stacktide.llm.splitting import DictEncodedPieces

MAX_COMMON_WORD_BYTES = 64


def count_pieces(
    texts: DataFrame, split_fn: Callable[[pa.Array], DictEncodedPieces]
) -> DataFrame:
    """Split the `text` column with `split_fn` and return each distinct `word` with its frequency (`uses`)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            pieces = split_fn(batch["text"])
            yield pa.record_batch(
                {"word": pieces.distinct, "uses": np.bincount(pieces.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, uses bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` short words in descending order of `uses`, to bound the size of a broadcast.

    A histogram of the counts, which is small because high counts are rare, gives the minimum count
    to qualify. Filtering on it first avoids every task sending `limit` rows to a single task to merge.
    """
    short_words = counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    histogram = (
        short_words.groupBy("uses").count().orderBy(desc("uses")).limit(limit).toArrow()
    )
    top_frequencies = histogram["uses"].to_numpy()[
        : np.searchsorted(np.cumsum(histogram["count"]), limit) + 1
    ]
    frequent_words = short_words.filter(
        col("uses") >= int(top_frequencies[-1] if len(top_frequencies) else 0)
    )
    return frequent_words.orderBy(desc("uses"), "word").limit(limit).toArrow()
