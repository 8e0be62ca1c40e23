"""Result comparison helpers and brute-force reference implementations."""

import csv
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from staylift.sources.tables import PREDICTIONS, SCORING, TRAINING


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (*TRAINING, *SCORING, PREDICTIONS):
            if (path := Path(data_dir, f"{table.name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_to_approx, expected_row))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert sorted(df.columns) == sorted(expected.column_names)
    assert_rows_equal(df, rows(expected.select(df.columns)))


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the records from a directory's CSV part files, in file name order."""
    files = (
        path.read_text().splitlines() for path in sorted(directory.glob("part-*.csv"))
    )
    return [record for lines in files for record in csv.DictReader(lines)]


def compute_pairwise_auc(scores, labels) -> float:
    """Compute the ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    positive = np.asarray(labels) == 1
    return float((np.sign(scores[positive, None] - scores[~positive]).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, options: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [value for value in row if not isinstance(value, float | list)]
        return repr(exact_values), [
            round(value, 8) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def _to_approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9)
        if isinstance(value, float | list)
        else value
    )
