"""Corpus pipeline: quality and toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve the input schema. Both classifiers are trained on that directory's `documents` and
`labels` tables, so a document's score doesn't depend on the other documents passed to the stage.
Every stage accepts an empty DataFrame, and columns that a stage doesn't read may be null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from stacktide.llm import bpe, queries
from stacktide.llm.fitting import keep
from stacktide.llm.jaccard_join import drop_near_copies
from stacktide.llm.mixing import build_cyclic_weights, mix_sources, explode_copies
from stacktide.llm.splitting import sanitize_text, word_count
from stacktide.llm.tables import read_table, resolve_tokenizer_path
from stacktide.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null and blank texts are dropped."""
    return keep(
        docs, queries.quality_model(spark, sf_dir).score() >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null text is scored as empty."""
    return keep(
        docs, queries.toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Rows with a null id are kept."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving their ids. Texts with no words are dropped."""
    sized_df = docs.select(
        "doc_id",
        "source",
        word_count(sanitize_text()).alias("size"),
        struct("*").alias("document"),
    )
    weights = build_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return explode_copies(
        mix_sources(sized_df, weights, queries.MIX_RATIO, queries.MAX_COPIES)
    ).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into `doc_id`, `ids` and `n_tokens`. Duplicates are kept, and null text has no tokens."""
    encoded_df = bpe.encode(
        docs, bpe.load_ranks(resolve_tokenizer_path(queries.ENCODING_RANKS))
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
