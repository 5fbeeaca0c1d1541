"""Helpers to run DuckDB and to compare results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayclock.operators.ordered import MIN_SEGMENT_ROWS_SETTING
from wayclock.operators.samples import BLOCK_SAMPLES_SETTING
from wayclock.sources.folders import UniqueFolder


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_partitions(spark, segment_rows=20, block_samples=48):
    """Reduce segment and block sizes so that small routes are partitioned like very large ones."""
    settings = {
        MIN_SEGMENT_ROWS_SETTING: segment_rows,
        BLOCK_SAMPLES_SETTING: block_samples,
    }
    return session_settings(spark, settings)


def precompute_test_results(request, compute) -> dict[str, Future]:
    """Call `compute` with the parameters of each selected test in the module; return futures by test id.

    Tiny Spark jobs leave most cores idle, so several are run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        return {
            test.nodeid: pool.submit(compute, **test.callspec.params) for test in tests
        }


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(conn.sql(sql))


def rows_of(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def _is_inexact(value) -> bool:
    return isinstance(value, float | list | np.ndarray)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Floats, including those in lists, may differ by `tolerance`."""

    def sort_key(row):
        return repr([row[name] for name in sorted(row) if not _is_inexact(row[name])])

    actual, expected = (
        sorted(rows_of(table), key=sort_key) for table in (actual, expected)
    )
    assert list(map(sort_key, actual)) == list(map(sort_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if _is_inexact(value) and not np.array_equal(actual_row[name], value):
                message = f"{name} of {sort_key(expected_row)}"
                np.testing.assert_allclose(
                    actual_row[name], value, tolerance, tolerance, err_msg=message
                )


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that both tables have the same column names, column types and rows."""

    def normalise_type(data_type):
        return (
            [normalise_type(data_type.value_type)]
            if pa.types.is_list(data_type)
            else data_type
        )

    schemas = [
        [(f.name, normalise_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_same_rows(actual, expected)


def omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def group_rows(rows, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def assert_quantile(estimate: float, values, quantile: float, rank_error: float):
    values = sorted(values)
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(values)), len(values))
    assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_history_rows(
    route: tuple, minutes, first_seq=0, start=datetime(2024, 1, 5, 20)
) -> list[tuple]:
    """Build history rows for a route polled every ten minutes, starting on a Friday evening by default."""
    return [
        (
            first_seq + i,
            start + timedelta(minutes=10 * i),
            *route,
            20.0,
            float(value),
            8.5,
        )
        for i, value in enumerate(minutes)
    ]


@contextmanager
def stop_before_publishing(folder_ending: str):
    """Inject a failure just before a batch is published to a matching folder, and expect the block to raise."""
    original_publish_as = UniqueFolder.publish_as

    def publish_or_fail(self, name):
        if self.parent.endswith(folder_ending):
            raise RuntimeError("stopped by the test")
        original_publish_as(self, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(UniqueFolder, "publish_as", publish_or_fail)
        # Disable cleanup to simulate a killed process.
        patch.setattr(UniqueFolder, "discard", lambda self: None)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def read_published_files(folder) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).rglob("batch=*/**/part-*")}
