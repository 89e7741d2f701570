"""Predefined queries. Each takes a session and an input directory, and returns a flat DataFrame.

Queries that write use a new warehouse under `spark.checkpoint.dir` and never modify the input. To
persist your own tables, call the jobs directly. Each module has a matching `*_sql` module with the
equivalent DuckDB SQL, and the tests compare their results.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stacktide.functions.text import join_items

# Default reporting date for the queries.
REPORT_DAY = date(2024, 4, 29)


def flat(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all by default), converting arrays to `|`-delimited strings."""
    array_columns = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    selected_columns = columns or df.columns
    return df.select(
        *[
            join_items(name).alias(name) if name in array_columns else name
            for name in selected_columns
        ]
    )
