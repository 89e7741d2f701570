"""Input tables, each stored as a Parquet file or directory and read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from stacktide.operators.joins import find_hot_keys
from stacktide.schemas import REPO_DAY_KEY, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its schema from `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tech_signals")


def read_deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_repos` and deduplicate redelivered records.

    Duplicates are identical in all columns. Including the date in the key allows date filter pushdown.
    """
    return read_table(spark, data_dir, "raw_repos").dropDuplicates(
        ["record_id", "scraped_date"]
    )


def find_hot_repo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot (repository, day) keys in `raw_repos` without deduplicating it first."""
    return find_hot_keys(read_table(spark, data_dir, "raw_repos"), REPO_DAY_KEY)


def save_table(
    df: DataFrame, path: str, partition_by: str | None = None, replace: bool = False
) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame that reads the written files.

    Fails if the path exists, unless `replace` is set. Only set it for tables the caller owns.
    """
    df.write.parquet(
        path, mode="overwrite" if replace else "error", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
