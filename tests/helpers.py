"""Assertion helpers and brute-force reference implementations."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from shelfrank.statements import build_statement


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def run_duckdb_query(name, data_dir):
    """Run the named statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(build_statement(name))
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, name, data_dir):
    expected_columns, expected_rows = run_duckdb_query(name, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(collect_rows(df), expected_rows)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def scans_during(spark):
    """Yield a list that is filled on exit with the location and columns of each query's distinct file scans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    spark.range(1).collect()
    baseline_id = iter_executions().next().executionId()
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield scans
    newest_first = iter_executions()
    while (execution := newest_first.next()).executionId() > baseline_id:
        scans += set(
            re.findall(
                r"Output \[\d+\]: .*\nBatched: .*\nLocation: .*",
                execution.physicalPlanDescription(),
            )
        )


@contextmanager
def session_setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def query_to_pandas(name, data_dir):
    columns, rows = run_duckdb_query(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def min_max_scale(values):
    return (values - values.min()) / (values.max() - values.min())


def reference_r2(label, prediction):
    label = np.asarray(label)
    prediction = np.asarray(prediction)
    return float(
        1 - ((label - prediction) ** 2).sum() / ((label - label.mean()) ** 2).sum()
    )


def fit_reference_ridge(inputs, label, alpha=1.0):
    """Fit a ridge regression and return the coefficients, intercept and R2."""
    design = np.c_[inputs, np.ones(len(label))]
    penalty = np.diag([alpha] * inputs.shape[1] + [0])
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.asarray(label)
    )
    return *solution.tolist(), reference_r2(label, design @ solution)


def huber_loss(residuals, coefficients, sigma, epsilon=1.35, alpha=0.0001):
    scaled_residuals = np.abs(residuals) / sigma
    losses = np.where(
        scaled_residuals < epsilon,
        scaled_residuals**2,
        2 * epsilon * scaled_residuals - epsilon**2,
    )
    return float((sigma * (1 + losses)).sum() + alpha * np.square(coefficients).sum())


def fit_reference_huber(inputs, label, epsilon=1.35, alpha=0.0001):
    """Fit a Huber regression by iteratively reweighted least squares.

    Returns an array of the coefficients followed by the intercept, and the minimized objective.
    """
    design = np.c_[inputs, np.ones(len(label))]
    label = np.asarray(label)
    weights, sigma = np.ones(len(label)), label.std()
    for _ in range(2000):
        weighted = design.T * weights
        solution = np.linalg.solve(
            weighted @ design + np.diag([alpha * sigma] * 3 + [0]), weighted @ label
        )
        residuals = np.abs(label - design @ solution)
        sigma = np.sqrt(np.mean(np.minimum(residuals, epsilon * sigma) ** 2))
        weights = epsilon * sigma / np.maximum(residuals, epsilon * sigma)
    return solution, huber_loss(residuals, solution[:3], sigma, epsilon, alpha)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and type(a) is type(b)


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.6e}") for value in row if isinstance(value, float)],
        [v is None for v in row],
    )
