"""Tests for file, table and database sources. All records, valid or malformed, are synthetic."""

import csv
import gzip
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starprep.operators.rows import SchemaError
from starprep.runtime import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from starprep.sources import tables
from starprep.sources.deliveries import (
    parse_by_header,
    parse_records,
    read_lines,
    scan_lines,
)
from starprep.sources.versioned import KeyedTable, VersionedTable, latest_by
from tests.support import get_query_plan, rows_of, settings

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, text string")


def test_line_numbers_are_preserved_across_file_splits(session, tmp_path):
    contents = {
        "a b+%.csv": [f"line {n}" * (n % 4) for n in range(300)],
        "b.csv": ["only"],
        "c.csv.gz": ["zipped", "", "a\rb"],
    }
    for name, lines in contents.items():
        data = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    expected = [
        (name, n, line)
        for name, lines in contents.items()
        for n, line in enumerate(lines, 1)
    ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 200,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(session, split_conf):
        actual = rows_of(read_lines(session, str(tmp_path)))
    assert actual == [(*line, ordinal) for ordinal, line in enumerate(expected, 1)]


def test_rejected_lines_include_rejection_reason(spark, tmp_path):
    lines = ["id,text", "1,ok", "", "2", '3,"open', "4,a,b", "NA,x"]
    (tmp_path / "f.csv").write_text("\n".join(lines))
    accepted, rejected = parse_records(
        scan_lines(spark, str(tmp_path)), ["id", "text"], "id"
    )
    assert rows_of(accepted.select("id", "text")) == [("1", "ok"), ("2", None)]
    assert rows_of(rejected.select("line_no", "line_text", "reason")) == [
        (5, '3,"open', "broken_quoting"),
        (6, "4,a,b", "too_many_fields"),
        (7, "NA,x", "missing_id"),
    ]


def read_by_header(session, input_dir):
    return parse_by_header(
        scan_lines(session, str(input_dir)), ["id", "first", "last"], "id"
    )


def test_quoted_newlines_are_preserved_across_file_splits(session, tmp_path):
    rng = random.Random(2)

    def random_text() -> str:
        return "".join(rng.choices('",\r\n\n aé', k=rng.randint(1, 5)))

    records = [
        {"id": f"{n:03}", "first": random_text(), "last": random_text()}
        for n in range(400)
    ]
    for file_index, columns in enumerate(
        [("id", "first", "last"), ("last", "id", "first")]
    ):
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(records[200 * file_index : 200 * (file_index + 1)])
    with settings(session, {"spark.sql.files.maxPartitionBytes": 700}):
        accepted, rejected = read_by_header(session, tmp_path)
    sorted_rows = accepted.orderBy("row_ord").select("id", "first", "last").collect()
    assert [row.asDict() for row in sorted_rows] == records and rejected.isEmpty()


def test_truncated_record_does_not_corrupt_other_records(spark, tmp_path):
    lines = [
        "last,id",
        '"cut off',
        "x,1",
        '"two',
        'lines",2',
        "x,3,",
        "short",
        "",
        '"cut off',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text('id,row_ord,first\n4,-7\n5,,5"')
    accepted, rejected = read_by_header(spark, tmp_path)
    assert rows_of(accepted.select("row_ord", "id", "first", "last")) == [
        (-7, "4", None, None),
        (3, "1", None, "x"),
        (4, "2", None, "two\nlines"),
    ]
    assert rows_of(rejected.drop("line_text")) == [
        ("a.csv", 2, "broken_quoting"),
        ("a.csv", 6, "too_many_fields"),
        ("a.csv", 7, "missing_id"),
        ("a.csv", 9, "broken_quoting"),
        ("b.csv", 3, "broken_quoting"),
    ]


@pytest.mark.parametrize(
    "header", ["first,last", "id,colour", "id,last,last", '"id', ""]
)
def test_invalid_header_raises_schema_error(spark, tmp_path, header):
    (tmp_path / "sound.csv").write_text("id\n1\n")
    (tmp_path / "odd.csv").write_text(f"{header}\n2\n")
    with pytest.raises(SchemaError, match="odd.csv"):
        read_by_header(spark, tmp_path)


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, caplog):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS"):
        (tmp_path / name).write_text("id\n")
    scan_lines(spark, str(tmp_path))
    assert "2 files" in caplog.text and ".c.csv, _b.csv" in caplog.text


def test_table_writes_match_columns_by_name_and_preserve_metadata(spark, tmp_path):
    table = "sources_test.pairs"
    schema = pairs(spark).schema
    tables.ensure_table(spark, table, schema, str(tmp_path))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('team' = 'data')")
    reordered_df = spark.createDataFrame([("b", 2)], "text string, id int")
    tables.table_append(pairs(spark, (1, "a")), table)
    tables.ensure_table(spark, table, schema, str(tmp_path))
    tables.table_append(reordered_df, table)
    assert rows_of(tables.table_scan(spark, table)) == [(1, "a"), (2, "b")]
    tables.table_reload(reordered_df, table)
    assert rows_of(tables.table_scan(spark, table)) == [(2, "b")]
    assert spark.table(table).schema == schema
    assert ("team", "data") in rows_of(spark.sql(f"SHOW TBLPROPERTIES {table}"))


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), pairs(spark).schema)
    table.replace(
        table.read(initial=pairs(spark, (1, "a"))).union(pairs(spark, (2, "b")))
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(table.read().withColumn("text", F.raise_error("made-up failure")))
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]
    table.replace(table.read().filter("id = 2"))
    assert rows_of(table.read()) == [(2, "b")]


def test_versioned_table_compacts_changes_and_ignores_replayed_steps(spark, tmp_path):
    schema = pairs(spark).schema
    table = VersionedTable(
        spark, str(tmp_path), schema, latest_by(["id"]), fold_after=2
    )
    for step in range(4):
        assert table.add(pairs(spark, (0, f"v{step}"), (step + 1, "x")), step)
        assert not table.add(pairs(spark, (0, "replayed")), step)
    assert rows_of(table.read()) == [(0, "v3"), (1, "x"), (2, "x"), (3, "x"), (4, "x")]
    assert rows_of(table.read(before=2)) == [(0, "v1"), (1, "x"), (2, "x")]
    assert table.superseded() == [f"{tmp_path}/step=0", f"{tmp_path}/step=1"]
    with pytest.raises(ValueError):
        table.add(pairs(spark), 0)


def test_reading_many_appended_steps_skips_uncommitted_step(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema, fold_after=2)
    for step in range(5):
        assert table.next_step() == step and table.add(
            spark.range(step, step + 1, 1, 1)
        )
    spark.range(9, 10).write.parquet(str(tmp_path / "step=5"))
    assert rows_of(table.read()) == [(step,) for step in range(5)]


def test_keyed_table_reports_actions_for_latest_load_only(session, tmp_path):
    table = KeyedTable(
        session, str(tmp_path), pairs(session).schema, "id", fold_after=2
    )
    table.replace(pairs(session, (1, "a"), (2, "b"), (3, "c")))
    loads = [
        ([(1, "A", "set"), (2, None, "removed")], [(1, "A", "set"), (3, "c", None)]),
        ([(4, "d", "set"), (3, None, "removed")], [(1, "A", None), (4, "d", "set")]),
        ([(2, "B", "set"), (1, None, "removed")], [(2, "B", "set"), (4, "d", None)]),
    ]
    for changes, expected in loads:
        changes_df = session.createDataFrame(
            changes, "id long, text string, action string"
        )
        assert table.apply(changes_df, ["set", "removed"]) == {"set": 1, "removed": 1}
        assert rows_of(table.read()) == expected
    assert rows_of(table.read(named_by=session.range(3))) == [(2, "B", "set")]


def test_keyed_table_with_single_load_is_read_without_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), pairs(spark).schema, "id")
    table.replace(pairs(spark, (1, "a"), (2, "b")))
    table.apply(
        pairs(spark, (2, "B"), (3, "c")).withColumn("action", F.lit("set")), ["set"]
    )
    assert "Exchange hashpartitioning" not in get_query_plan(table.read())
    assert rows_of(table.read()) == [(1, "a", None), (2, "B", "set"), (3, "c", "set")]


def test_scratch_paths_are_under_shared_checkpoint_dir(spark):
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x").startswith(base_dir)
    assert base_dir.removeprefix("file:") in materialize(spark.range(1)).inputFiles()[0]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
