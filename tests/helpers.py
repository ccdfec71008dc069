"""Helpers for comparing results and building small test tables."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgauge import plain_sql, schemas
from shelfgauge.operators import joins, loading
from shelfgauge.sources import scratch


@contextmanager
def changed_settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def plans_for_huge_tables(spark, always_broadcast_bytes: int = 6_000):
    """Force large-scale query plans: only tables as small as the sample calendar are broadcast."""
    with (
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(joins, "ALWAYS_BROADCAST_BYTES", always_broadcast_bytes),
        mock.patch.object(scratch, "TINY_TABLE_BYTES", -1),
        mock.patch.object(loading, "MIN_FACTS_PER_PARTITION", 1),
    ):
        yield


def run_sql(location, sql: str, *view_names: str) -> pa.Table:
    """Query the tables at `location` with DuckDB, exposing the named plain SQL statements as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(location, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name in view_names:
            connection.execute(
                f"CREATE VIEW {name} AS {plain_sql.build_statement(name)}"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table) -> list[dict]:
    """Convert a Spark DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def to_sorted_tuples(table, *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of row tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in to_records(table)),
        key=_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to about nine digits."""
    actual = to_records(actual)
    expected = to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    assert list(actual[0]) == columns, f"columns {list(actual[0])} instead of {columns}"
    for got, wanted in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert all(
            map(_is_close, got, wanted)
        ), f"{columns}:\n{got} instead of\n{wanted}"


def assert_matches_plain_sql(result_df: DataFrame, query_name: str, location) -> None:
    """Assert that the result has the same column types and rows as the query's plain SQL version."""
    actual = result_df.toArrow()
    expected = run_sql(location, plain_sql.build_statement(query_name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(actual, expected)


def write_table(location, name: str, rows: list[dict], part: str | None = None) -> None:
    """Write rows as the Parquet table `name`, or as one `part` file of it; missing columns are null."""
    path = Path(location, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_table(location, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(location, f"{name}.parquet")).to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, str(field.type).split("<")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
