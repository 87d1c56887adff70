"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse import plain_sql


class ReferenceSqlRunner:
    """Runs SQL against a directory of Parquet tables, caching intermediate results for dependent queries."""

    def __init__(self, data_dir: str):
        self._done: set[str] = set()
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            self.connection.read_parquet(str(file)).create_view(file.stem)

    def result(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")

    def query(self, statement: str) -> pa.Table:
        for dependency in plain_sql.resolve_dependencies(statement):
            if dependency not in self._done:
                self.connection.execute(
                    f"CREATE TABLE {dependency} AS {plain_sql.statements()[dependency]}"
                )
                self._done.add(dependency)
        return self.connection.sql(statement).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _canonical_json(text: str | None) -> str | None:
    return (
        None
        if text is None
        else json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            [_canonical_json(text) for text in column.to_pylist()]
            if name.endswith("_json")
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    ]

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.7g}" if isinstance(value, float) else str(value) for value in row
        ]

    return sorted(zip(*columns, strict=True), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
