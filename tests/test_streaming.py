"""Test that streaming output matches batch output regardless of input splits or crashes."""

import random
import shutil
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starprep.listings.sql import with_parsed_numbers
from starprep.plans.staging_sql import ACCEPTED_RECORDS_SQL
from starprep.streaming import loading, monitoring
from starprep.streaming.runner import Pace, StreamingJob
from tests.datasets import make_edge_case_tables
from tests.support import assert_matches_sql, rows_of

SOURCES = {
    loading.stream_stage_listings: "annonces_raw",
    loading.stream_clean_listings: "annonces_raw",
    monitoring.stream_daily_city_counts: "annonces_raw",
    monitoring.stream_quality_monitor: "annonces_raw",
    monitoring.stream_price_tracker: "annonces_raw",
    monitoring.stream_listing_spells: "annonces_raw",
}
FILE_BY_FILE = Pace(files_per_batch=1)


class FileArrivalSimulator:
    """A copy of a data directory in which one table arrives in three files of shuffled rows."""

    def __init__(self, data_dir: str, table: str, dest):
        name = f"{table}.parquet"
        self.data_dir = str(
            shutil.copytree(data_dir, dest, ignore=shutil.ignore_patterns(name))
        )
        self.inbox = dest / name
        self.inbox.mkdir()
        self.rows = pq.read_table(f"{data_dir}/{name}")
        self.order = random.Random(1).sample(range(len(self.rows)), len(self.rows))

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(
                self.rows.take(self.order[part::3]), self.inbox / f"{part}.parquet"
            )


@pytest.fixture
def crash(monkeypatch):
    """Run a stream that fails after writing its second batch but before Spark commits it."""
    original_run = StreamingJob.run

    def failing_run(job, df, process_batch, *args, **kwargs):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up outage")

        original_run(job, df, process_then_fail, *args, **kwargs)

    def run_with_failure(start_stream):
        expect_failure = pytest.raises(StreamingQueryException, match="made-up")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(StreamingJob, "run", failing_run)
            start_stream()

    return run_with_failure


def test_each_file_is_ingested_exactly_once(spark, awkward_data, tmp_path, crash):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    line_rows = sorted(
        tuple(row.values()) for row in make_edge_case_tables()["annonces_csv"]
    )
    by_file = groupby(line_rows, lambda row: row[0])
    contents = [(name, [row[2] for row in rows]) for name, rows in by_file]

    def write_files(files):
        for name, lines in files:
            (inbox / name).write_bytes(
                "".join(f"{line}\r\n" for line in lines).encode()
            )

    def start_stream():
        config = Pace(files_per_batch=2)
        return loading.land_deliveries(
            spark, str(inbox), tmp_path / "out", config, by_header=False
        )

    write_files(contents[2:])
    crash(start_stream)
    write_files(contents[:2])
    query = with_parsed_numbers(
        f"(SELECT * EXCLUDE (row_ord) FROM ({ACCEPTED_RECORDS_SQL}))"
    )
    assert_matches_sql(start_stream(), query, awkward_data)
    rejected = spark.read.parquet(
        str(tmp_path / "out" / "streams" / "deliveries" / "quarantine")
    )
    unclosed = rejected.filter("line_text LIKE 'unclosed%'").select("file_name")
    assert rows_of(unclosed) == [("Z.csv",), ("a 1+%.csv",), ("a!.csv",), ("b.csv",)]
