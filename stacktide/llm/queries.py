"""Predefined corpus queries. Each applies one operator to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    mode,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from stacktide.llm import bpe
from stacktide.llm.fitting import held_out
from stacktide.llm.graph_search import search
from stacktide.llm.hamming_search import nearest_codes, sign_code
from stacktide.llm.jaccard_join import jaccard_components
from stacktide.llm.language_model import score_texts, train_language_model
from stacktide.llm.mixing import build_cyclic_weights, mix_sources
from stacktide.llm.neighbour_graph import build_graph, is_valid_vector
from stacktide.llm.quality import QualityModel, fit_quality
from stacktide.llm.splitting import sanitize_text, word_count
from stacktide.llm.tables import read_table, resolve_tokenizer_path
from stacktide.llm.token_counts import token_count, with_prefix_counts
from stacktide.llm.token_files import read_token_files, write_token_files
from stacktide.llm.toxicity import ToxicityModel, fit_toxicity
from stacktide.session import make_staging_path, materialize

TOKEN_LIMIT = 512
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
NEIGHBOURS = 10
IS_QUERY = "vec_id % 100 = 0"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
FILE_TOKENIZER = "word_bpe_49k.json"


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its cluster of exact and near-duplicates."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the `TOKEN_LIMIT` context length."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = with_prefix_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        token_count(col("prefix_counts")).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing sources by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(sanitize_text()).alias("size")),
        "sizes",
    )
    mixed = mix_sources(
        doc_sizes,
        build_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_RATIO,
        MAX_COPIES,
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    ranks = bpe.load_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return bpe.decode(encoded, bpe.build_token_table(spark, ranks)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    path = make_staging_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        END_ID,
        by_word=True,
    )
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    return _classify_documents(
        spark, data_dir, quality_model(spark, data_dir).score(), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    return _classify_documents(
        spark, data_dir, toxicity_model(spark, data_dir).score(), TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    scored = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of every 100th embedding by Hamming distance on sign bits."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    num_bits = vectors.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
    codes = vectors.filter(size("embedding") == num_bits).select(
        "vec_id", sign_code("embedding").alias("code")
    )
    codes = materialize(codes, "codes")
    return nearest_codes(codes, codes.filter(IS_QUERY), num_bits, NEIGHBOURS)


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate 10 nearest neighbours of every 100th embedding by searching the k-NN graph."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = search(build_graph(vectors), vectors.filter(IS_QUERY), NEIGHBOURS)
    return neighbours.withColumnRenamed("distance", "score")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))


def _classify_documents(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
