"""Helpers for inspecting job output and comparing it with reference SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.catalog import with_input_relations


def collect_rows(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a multiset of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of an output folder's part files in file name order."""
    files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def snapshot_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a folder."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def exact(query: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL query over a data folder's parsed inputs and return a pandas DataFrame."""
    return run_sql(with_input_relations(query), data_dir).to_pandas()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in a data folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a SQL query over the same data folder."""
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), _describe_first_difference(
            actual, expected, name
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, err_msg=name
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _describe_first_difference(actual: pa.Table, expected: pa.Table, name: str) -> str:
    index = next(
        index
        for index, pair in enumerate(zip(actual[name], expected[name]))
        if pair[0] != pair[1]
    )
    return f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
