"""Streaming jobs for the four pipeline stages: landing, staging, cleaning and modeling.

Every table commits each micro-batch as one version, so replaying a batch is idempotent.
Rerunning a job with the same ``output_dir`` resumes it from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from starprep.functions.columns import all_not_null
from starprep.listings import inputs, rules, schema
from starprep.listings.schema import COLLECTED, DATE, FIELDS, ID, ORDER, STAR, columns
from starprep.operators.dimensions import Dimension, Star, build_fact, find_new_members
from starprep.operators.impute import fit_fills
from starprep.operators.rows import dedup_by_key, within_limits
from starprep.plans import cleaning, staging
from starprep.plans.features import with_features
from starprep.runtime import run_in_parallel
from starprep.sources import deliveries
from starprep.sources.tables import save
from starprep.sources.versioned import keep_all, latest_by
from starprep.streaming.runner import Pace, StreamingJob

_REASON_FIELDS = columns(StringType(), "reason")
_LANDING_SCHEMA = StructType(
    [*columns(StringType(), "file_name"), *schema.STAGED_FIELDS]
)
_CLEANED_SCHEMA = StructType(
    [
        *columns(LongType(), ORDER),
        *schema.CLEAN_FIELDS,
        *columns(BooleanType(), "accepted"),
    ]
)


def land_deliveries(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    by_header: bool = True,
) -> DataFrame:
    """Append the records of each CSV file that arrives under ``folder`` to a landing table.

    Every file is loaded exactly once, and rejected lines are quarantined with their file name.
    Files are parsed as in `staging.stage_deliveries`. Returns the landing table: all accepted
    records, including duplicates, with typed numeric fields and the source ``file_name``.
    """
    job = StreamingJob(spark, "deliveries", output_dir, pace)
    landing = job.table("landing", _LANDING_SCHEMA)
    quarantine = job.table("quarantine", StructType([*schema.LINES, *_REASON_FIELDS]))
    parse = deliveries.parse_by_header if by_header else deliveries.parse_records
    deliveries.warn_of_hidden_files(spark, folder)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = parse(batch, FIELDS, ID)
        run_in_parallel(
            spark,
            lambda: landing.add(staging.cast_numeric_fields(accepted), batch_id),
            lambda: quarantine.add(rejected, batch_id),
        )

    reader = job.reader(deliveries.TEXT_SCHEMA).options(**deliveries.TEXT_OPTIONS)
    job.run(
        deliveries.add_line_metadata(reader.format("text").load(folder)), ingest_batch
    )
    return landing.read()


def stream_stage_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally load the feed into a staging table.

    Keeps the first record of each listing across all batches and quarantines records without an
    ID. Returns the table, whose final rows match the output of `stage_listings`.
    """
    job = StreamingJob(spark, "staging", output_dir, pace)
    table = job.table(
        "annonces", schema.STAGED, lambda rows: dedup_by_key(rows, [ID], [ORDER])
    )
    quarantine = job.table("quarantine", StructType([*schema.RAW, *_REASON_FIELDS]))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            spark,
            lambda: table.add(staging.first_records(batch), batch_id),
            lambda: quarantine.add(staging.without_id(batch), batch_id),
        )

    job.run(job.read_feed(data_dir), merge_batch)
    return table.read()


def clean_records(
    records: DataFrame, aliases: DataFrame | None, fill_values: DataFrame
) -> DataFrame:
    """Clean each raw record using precomputed fill values and add an ``accepted`` flag.

    A missing date defaults to the collection date, since an unbounded stream has no latest date.
    """
    prepared = cleaning.prepare(staging.cast_numeric_fields(records), aliases)
    return cleaning.impute_from_group_stats(prepared, fill_values).withColumns(
        {
            DATE: F.coalesce(DATE, F.col(COLLECTED).cast("date")),
            "accepted": all_not_null(ID) & within_limits(rules.LIMITS),
        }
    )


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Clean incoming records and route them to a clean table or a quarantine table.

    Missing values are imputed from staging table statistics saved when the stream first started,
    so results do not depend on batching or restarts. Returns the union of both tables, with
    ``accepted`` true for records that have an ID and pass the range checks.
    """
    job = StreamingJob(spark, "cleaning", output_dir, pace)
    aliases = inputs.aliases(spark, data_dir)
    clean = job.table("annonces", _CLEANED_SCHEMA)
    quarantine = job.table("quarantine", _CLEANED_SCHEMA)
    if not job.warehouse.history("stream_fill_values_stored"):
        prepared = cleaning.prepare(inputs.staged(spark, data_dir), aliases)
        save(fit_fills(prepared, rules.GROUP_FILLS), job.path("fill_values"))
        job.warehouse.record("stream_fill_values_stored")
    fill_values = spark.read.parquet(job.path("fill_values"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache the batch so that parsing and imputation run once for both tables.
        cleaned = (
            clean_records(batch, aliases, fill_values)
            .select(*_CLEANED_SCHEMA.names)
            .persist()
        )
        try:
            clean.add(cleaned.filter(F.col("accepted")), batch_id)
            quarantine.add(cleaned.filter(~F.col("accepted")), batch_id)
        finally:
            cleaned.unpersist()

    job.run(job.read_feed(data_dir), append_batch)
    return clean.read().union(quarantine.read())


def stream_build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    as_of_year: int | None = None,
) -> DataFrame:
    """Incrementally load clean listings into a star schema.

    New dimension members are written before each batch's facts and get stable surrogate keys.
    Facts are upserted by listing ID. Ages are relative to ``as_of_year`` (default: current year).
    Returns one row per fact, joined with its dimension attributes.
    """
    job = StreamingJob(spark, "star", output_dir, pace)
    facts = job.table(STAR.fact_table, schema.FACT, latest_by([ID]))
    dimensions = {
        dim: job.table(dim.table, schema.DIMENSION_SCHEMAS[dim], keep_all)
        for dim in STAR.dimensions
    }

    def read_dimensions() -> dict[Dimension, DataFrame]:
        return {dim: table.read() for dim, table in dimensions.items()}

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        existing_members = {
            dim: table.read(before=batch_id) for dim, table in dimensions.items()
        }
        new_members = find_new_members(
            with_features(batch, as_of_year), existing_members, ORDER
        )
        run_in_parallel(
            spark,
            *[
                partial(dimensions[dim].add, new_members[dim], batch_id)
                for dim in new_members
            ],
        )
        latest = dedup_by_key(batch.drop("titre"), [ID], [ORDER], last=True)
        listings = with_features(latest, as_of_year)
        facts.add(
            build_fact(listings, STAR, read_dimensions(), distinct=True), batch_id
        )

    job.run(job.read_table(data_dir, inputs.CLEAN, schema.CLEAN), load_batch)
    return Star(STAR, facts.read(), read_dimensions()).flatten()
