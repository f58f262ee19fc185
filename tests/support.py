"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(query: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any named Arrow tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(pattern)).create_view(path.stem)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in a sort order robust to small floating-point differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [float(f"{v:.7g}") for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not all(map(values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the query output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert_same_rows(rows_of(actual), rows_of(expected))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Count the records that Spark reads, shuffles and writes within a block."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield totals
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
