"""Helpers for building small inputs and comparing results."""

import inspect
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from keepstep import Control
from keepstep.frames import metadata_frame
from keepstep.sources import FrameSource


def get_data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return metadata_frame(spark, rows, schema)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return float(f"{value:.7g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, ignoring row order but preserving duplicate counts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        _normalize_value(row)
        for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing: {missing[:3]}; {len(unexpected)} surplus: {unexpected[:3]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return str(data_type)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        _normalize_type(pa.struct(table.schema))
        for table in (actual_table, expected_table)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} are not {expected_schema}"
    assert_rows_equal(actual_table, expected_table)


def source(
    spark: SparkSession,
    schema: str,
    *rows: Sequence,
    name: str = "origin",
    **column_roles,
) -> FrameSource:
    return FrameSource(create_df(spark, schema, *rows), name, **column_roles)


def get_log_entries(control: Control) -> list[tuple]:
    """Return (operation_code, rows_affected) for each log entry, in write order."""
    return [
        tuple(row)
        for row in control.log()
        .orderBy("log_id")
        .select("operation_code", "rows_affected")
        .collect()
    ]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run `check` concurrently for each selected test that uses the requesting fixture, yielding futures keyed by arguments.

    Arguments are matched to test parameters by name. Run serially, checks on tiny tables would leave most cores idle.
    """
    param_names = inspect.signature(check).parameters
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [
        tuple(test.callspec.params[name] for name in param_names)
        for test in tests
        if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(inheritable_thread_target(spark)(check), *case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def fail_on_call(
    monkeypatch, target: object, method_name: str, call_number: int, after: bool = False
) -> None:
    """Patch a method to raise `InjectedFailure` on its nth call. If `after` is true, run the original method first."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("link lost")

    monkeypatch.setattr(target, method_name, failing_wrapper)
