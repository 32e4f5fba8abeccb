"""Test helpers for comparing results with reference SQL and inspecting query plans."""

import itertools
import math
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfcast.runtime import files

TABLES = ("train_rows", "test_rows", "csv_lines", "score_requests", "sales_reports")


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_in_write(number):
    """Make `files.write_bytes` call `number` (zero-based) write half its content, then raise."""
    original_write = files.write_bytes
    call_counter = itertools.count()

    def write_or_interrupt(spark, path, content):
        should_interrupt = next(call_counter) == number
        original_write(
            spark, path, content[: len(content) // 2] if should_interrupt else content
        )
        if should_interrupt:
            raise InterruptedError("made-up stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_bytes", write_or_interrupt)
        yield


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def rows_of(table):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by content."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def sort_key(row):
        scalars = [value for value in row if not isinstance(value, list)]
        exact = [repr(value) for value in scalars if not isinstance(value, float)]
        rounded = [
            f"{value:.6e}" if isinstance(value, float) else "" for value in scalars
        ]
        return exact, rounded, repr(row)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def alike(found, wanted):
    """Compare values recursively, allowing for floating-point rounding error."""
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(alike, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found, wanted):
    found, wanted = rows_of(found), rows_of(wanted)
    assert len(found) == len(wanted)
    assert [pair for pair in zip(found, wanted) if not alike(*pair)][:3] == []


def values(df, column):
    """Collect a column or expression from a small local DataFrame, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def table(spark, schema, *rows):
    """Create a small DataFrame from tuples, or from bare values for a single-column schema."""
    names = [field.split()[0] for field in schema.split(", ")]
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def make_training_df(spark, features, labels):
    """Create a training DataFrame from a feature matrix and labels."""
    columns = {
        "row_id": np.arange(len(labels)),
        "features": np.asarray(features, float).tolist(),
        "label": np.asarray(labels, float),
    }
    return spark.createDataFrame(pa.table(columns))


def predictions(model, df):
    """Return the model's predictions, ordered by row ID."""
    return model.transform(df).toArrow().sort_by("row_id")["prediction"].to_numpy()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_row_strings(df):
    """Collect rows as sorted strings so that rows containing NaN can be compared exactly."""
    return sorted(map(repr, df.collect()))
