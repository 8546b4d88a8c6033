"""Helpers for order-independent result comparison and query plan inspection."""

from __future__ import annotations

import csv
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records) -> list[tuple]:
    """Sort tuples in the same order as ``rows``: by value, nulls first, with floats compared last."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(records, key=sort_key)


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read a folder's CSV part files with Python's csv module and return their common header and sorted records."""
    headers, records = set(), []
    for part_file in Path(folder).rglob("part-*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        records += data_rows
    (header,) = headers
    return list(header), sorted(records)


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(result: DataFrame) -> set[str]:
    """Return the names of all columns that the plan shuffles or broadcasts."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"Exchange\nInput .*", plan))))


def count_scanned_rows(result: DataFrame) -> int:
    """Count the rows read by the file scans of an already collected result. AQE must be disabled."""
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "FileScan" in scan.toString()
    )


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``counter`` each time a job computes a row."""

    def increment() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment, "boolean").asNondeterministic()())


def count_shuffled_rows(result: DataFrame) -> int:
    """Collect a result and count the shuffle records written. AQE must be disabled."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    result.toArrow()
    return count_records_written(result._jdf.queryExecution().executedPlan())


def find_unscalable_operators(result: DataFrame) -> list[str]:
    """Find Cartesian products, nested loop joins, row-at-a-time Python UDFs and unpartitioned windows in the plan."""
    global_window = r"Window .*\n.*Sort .*\n.*SinglePartition"
    return re.findall(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{global_window}",
        physical_plan(result),
    )


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a tolerance for floating-point values."""
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
