"""Helpers for comparing results with expected rows or DuckDB, and for inspecting job output."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(x) else float(f"{x:.12g}") for x in float_values
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def sorted_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_rows_equal(result, expected.fetchall())


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def pairwise_auc(actual: Iterable[float], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    actual, scores = np.array(list(actual)), np.array(list(scores))
    positives = scores[actual == 1]
    margins = [np.sign(positives - negative).mean() for negative in scores[actual == 0]]
    return float(np.mean(margins) + 1) / 2


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def report(directory: Path, name: str) -> dict:
    """Load the metrics from a job's JSON report."""
    return json.loads((directory / f"{name}.json").read_text())


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


@contextmanager
def crash_in(owner: object, name: str) -> Iterator[None]:
    """Patch a function to raise after it completes, and expect the enclosed block to fail."""
    original = getattr(owner, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, name, call_then_raise)
        yield
