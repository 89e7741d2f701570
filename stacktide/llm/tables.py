"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stacktide.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels` or `embeddings`. Operators cast the columns they use."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
