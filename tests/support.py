"""Helpers for building small tables and comparing results."""

import math
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stacktide.schemas import TABLE_SCHEMAS
from stacktide.sources.partitioned import DatePartitionedTable

TODAY = date(2024, 4, 29)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of `TODAY`."""
    return datetime(2024, 4, 29) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or a DDL string; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_partition_files(table: DatePartitionedTable, day: date) -> set[str]:
    """Return the names of the data files in the table's partition for `day`."""
    return {
        file.name
        for file in Path(table.path, f"{table.partition}={day}").glob("part-*")
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the input tables in `data_dir` and return the rows as dicts."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[dict]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if expected:
        assert sorted(table.column_names) == sorted(expected[0]), (
            table.column_names,
            expected[0],
        )

    def to_sorted_tuples(rows: list[dict]) -> list[tuple]:
        return sorted(
            (tuple(row[name] for name in table.column_names) for row in rows),
            key=_sort_key,
        )

    for got, wanted in zip(
        to_sorted_tuples(table.to_pylist()), to_sorted_tuples(expected)
    ):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    assert table.num_rows == len(
        expected
    ), f"got {table.num_rows} rows, wanted {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, _normalize_for_sort(value)) for value in row]


def _normalize_for_sort(value):
    if isinstance(value, float):
        return math.inf if math.isnan(value) else float(f"{value:.9g}")
    return 0 if value is None else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
