"""Incremental loads: appends, upserts and partition overwrites.

These jobs never modify the data directory. The first run copies the existing tables into the output
directory, and each later run builds on the previous one and writes only its changes. If the data
directory contains only the incoming batch, the copy is initialized from the warehouse's tables.
All other jobs can read the result by using the warehouse as their data directory.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from starprep.functions.derived import month_start
from starprep.listings import inputs, merged, schema
from starprep.listings.merged import FEED_ORDER, MergedTables
from starprep.listings.schema import (
    COLLECTED,
    DATE,
    DATE_ORDER,
    DETAILS,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TRANSACTION,
    FIELDS,
    ID,
    ORDER,
    STAR,
)
from starprep.listings.warehouse import Warehouse
from starprep.operators.changes import join_snapshots
from starprep.operators.dimensions import (
    Star,
    build_fact,
    greatest_ids,
    assign_member_keys,
)
from starprep.operators.joins import fits_broadcast, lookup, filter_by_keys
from starprep.operators.keys import require_primary_key
from starprep.operators.rows import dedup_by_key, project
from starprep.operators.sifting import split_duplicate_candidates, bloom_lookup
from starprep.plans import cleaning
from starprep.plans.features import with_features
from starprep.plans.staging import (
    cast_numeric_fields,
    filter_records_with_id,
    without_id,
)
from starprep.runtime import (
    run_in_parallel,
    logged_step,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from starprep.sources import tables
from starprep.sources.versioned import ACTION_COLUMN, INSERTED, KeyedTable

_APPENDED_SCHEMA = StructType(
    [*schema.STAGED, *schema.columns(BooleanType(), "appended")]
)
_SUMMARY_KEYS = ("month", "ville", "transaction")
_SUMMARY_INPUT_SCHEMA = StructType(
    [schema.CLEAN[c] for c in (ID, DATE, "ville", "transaction", "prix")]
)


def _resolve_source_path(data_dir: str, warehouse: Warehouse, table: str) -> str:
    """Return the source directory for a working copy of ``table``, preserving earlier loads."""
    spark, root = warehouse.spark, warehouse.root
    is_first_load = inputs.holds(spark, data_dir, table) and not inputs.is_merged(
        spark, root, table
    )
    return data_dir if is_first_load else root


def _promote_staging(table: str, data_dir: str, warehouse: Warehouse) -> None:
    """Make ``table`` the active staging table and ensure the warehouse has an alias table."""
    spark = warehouse.spark
    if not inputs.holds(spark, warehouse.root, inputs.ALIASES):
        has_aliases = inputs.holds(spark, data_dir, inputs.ALIASES)
        path = inputs.resolve_table_path(spark, data_dir, inputs.ALIASES)
        cleaning.store_aliases(warehouse, path if has_aliases else None)
    MergedTables(spark, warehouse.root).take_over("staging", table=table)


def append_unseen(feed: DataFrame, table: str, warehouse: Warehouse) -> int:
    """Append the first record of each listing missing from ``table`` and return the count.

    Only ids and feed positions are compared, so a load with no new listings reads no other columns.
    """
    existing_ids = tables.table_scan(warehouse.spark, table).select(
        ID, F.lit(True).alias("stored")
    )
    # Avoid an anti join: Spark would push it below the aggregation that deduplicates hot keys.
    new_positions, new_count = materialize_with_count(
        filter_records_with_id(feed)
        .groupBy(ID)
        .agg(F.min(ORDER).alias(ORDER))
        .join(existing_ids, ID, "left")
        .filter(F.col("stored").isNull())
        .select(ORDER)
    )
    if new_count:
        records = cast_numeric_fields(feed.join(new_positions, ORDER, "left_semi"))
        tables.table_append(records.withColumn("appended", F.lit(True)), table)
    warehouse.record("staging_appended", rows_appended=new_count)
    return new_count


def append_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new listings to a copy of the staging table, leaving existing rows as is.

    The append runs a second time to verify completeness and must then add no rows. Returns the
    table, one row per listing, with ``appended`` true for rows that came from a feed.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = inputs.feed(spark, data_dir)
    table = warehouse.table("staging", merged.APPENDED, _APPENDED_SCHEMA)
    if (
        MergedTables(spark, warehouse.root).note("staging").get("table")
        != merged.APPENDED
    ):
        existing = inputs.staged(
            spark, _resolve_source_path(data_dir, warehouse, inputs.STAGED)
        )
        tables.table_reload(existing.withColumn("appended", F.lit(False)), table)
        _promote_staging(merged.APPENDED, data_dir, warehouse)
    if append_unseen(feed, table, warehouse) and append_unseen(feed, table, warehouse):
        raise RuntimeError(f"{table} still lacked listings after they were appended")
    return tables.table_scan(spark, table).drop(ORDER)


def init_merged_staging(data_dir: str, warehouse: Warehouse) -> KeyedTable:
    """Return the merged staging table, seeding it from the existing one if it is not active."""
    spark = warehouse.spark
    merged_tables = MergedTables(warehouse.spark, warehouse.root)
    if merged_tables.note("staging").get("table") != merged.UPSERTED:
        source_dir = _resolve_source_path(data_dir, warehouse, inputs.STAGED)
        existing = tables.empty_frame(spark, schema.STAGED)
        if inputs.holds(spark, source_dir, inputs.STAGED):
            existing = inputs.staged(spark, source_dir)
        merged_tables.staging.replace(
            existing.withColumns(dict.fromkeys((COLLECTED, FEED_ORDER), F.lit(None)))
        )
        _promote_staging(merged.UPSERTED, data_dir, warehouse)
    return merged_tables.staging


def upsert_feed(feed: DataFrame, table: KeyedTable, warehouse: Warehouse) -> None:
    """Upsert the latest record for each listing, unless the existing row is newer.

    The feed is deduplicated first, then compared only with existing rows that have a matching id.
    Most listings are new and appear once; for those, only the id is shuffled.
    """

    def materialize_latest_records() -> DataFrame:
        duplicate_candidates, unique_records = split_duplicate_candidates(
            filter_records_with_id(feed), ID
        )
        latest = dedup_by_key(
            duplicate_candidates, [ID], [COLLECTED, ORDER], last=True
        ).unionByName(unique_records)
        typed = cast_numeric_fields(latest).withColumn(FEED_ORDER, F.col(ORDER))
        return materialize(typed, tables.COMPACT_PARQUET_OPTIONS)

    version = F.struct(COLLECTED, FEED_ORDER)
    details = F.struct(*DETAILS)
    action = (
        F.when(F.col("stored_age").isNull(), INSERTED)
        .when(details.eqNullSafe(F.col("stored_details")), "unchanged")
        .otherwise("updated")
    )
    is_correction = (version == F.col("stored_age")) & (
        F.col(ACTION_COLUMN) == "updated"
    )
    with scratch_scope(warehouse.spark):
        quarantined, batch = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.quarantine("staging", without_id(feed)),
            materialize_latest_records,
        )
        existing = table.read(named_by=batch)
        existing = existing.select(
            ID, version.alias("stored_age"), details.alias("stored_details")
        )
        changes = (
            bloom_lookup(batch, materialize(existing), ID)
            .withColumn(ACTION_COLUMN, action)
            .filter(
                F.col("stored_age").isNull()
                | (version > F.col("stored_age"))
                | is_correction
            )
        )
        counts = table.apply(changes, (INSERTED, "updated"))
    warehouse.record("staging_merged", **counts, quarantined=quarantined)


def upsert_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a copy of the staging table, keeping the latest record per listing.

    Records are ordered by collection time, so a late-arriving record never overwrites a newer one
    from this or an earlier feed. If the merge fails, the previous version stays readable. Returns
    the table, one row per listing, with this load's ``action``: ``inserted``, ``updated`` or
    ``unchanged``.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = inputs.feed(spark, data_dir)
    table = init_merged_staging(data_dir, warehouse)
    upsert_feed(feed, table, warehouse)
    return (
        table.read().select(*FIELDS, ACTION_COLUMN).fillna({ACTION_COLUMN: "unchanged"})
    )


def diff_feed_against_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full reload to catch a truncated or corrupted feed before it overwrites any data.

    Returns one row per listing that would differ: its ``change`` (``added``, ``removed`` or
    ``changed``), the ``changed_fields``, and its old and new price.
    """
    records = cast_numeric_fields(filter_records_with_id(inputs.feed(spark, data_dir)))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("changed_fields") != "", "changed")
    )
    return (
        join_snapshots(
            inputs.staged(spark, data_dir), records, ID, DETAILS, order=[ORDER]
        )
        .select(
            ID,
            change_type.alias("change"),
            "changed_fields",
            F.col("old.prix").alias("old_prix"),
            F.col("new.prix").alias("new_prix"),
        )
        .filter(F.col("change").isNotNull())
    )


def init_merged_star(data_dir: str, warehouse: Warehouse) -> MergedTables:
    """Return the merged tables, seeding their star from the existing one if it is not active."""
    spark = warehouse.spark
    merged_tables = MergedTables(warehouse.spark, warehouse.root)
    if merged_tables.note("star"):
        return merged_tables
    source_dir = _resolve_source_path(data_dir, warehouse, STAR.fact_table)
    if inputs.holds(spark, source_dir, STAR.fact_table):
        source_star = inputs.star(spark, source_dir)
    else:
        members = {
            dim: tables.empty_frame(spark, schema.DIMENSION_SCHEMAS[dim])
            for dim in STAR.dimensions
        }
        source_star = Star(STAR, tables.empty_frame(spark, schema.FACT), members)
    max_foreign_keys, *_ = run_in_parallel(
        spark,
        partial(greatest_ids, [source_star.fact], STAR.foreign_keys),
        partial(require_primary_key, source_star.fact, [ID], STAR.fact_table),
        partial(merged_tables.fact.replace, source_star.fact),
        *[
            partial(table.replace, source_star.members[dim])
            for dim, table in merged_tables.dimensions.items()
        ],
    )
    merged_tables.take_over("star", reserved_ids=max_foreign_keys)
    return merged_tables


def _store_members_and_build_facts(
    features: DataFrame, order: str, own: MergedTables
) -> DataFrame:
    """Write the new dimension members in ``features`` and return its facts with validated keys.

    New surrogate keys exceed every key in the dimension and in the initial fact table, so orphaned
    facts cannot accidentally match a new member. Members are written before the facts that
    reference them, so an interrupted run is safe to retry.
    """
    spark, existing_members = own.spark, own.members()
    reserved_ids = own.note("star")["reserved_ids"]
    max_ids = greatest_ids(existing_members.values(), STAR.foreign_keys)
    id_offsets = {key: max(reserved_ids[key], max_ids[key]) for key in max_ids}
    new_members = assign_member_keys(
        features, STAR.dimensions, order, existing_members, id_offsets
    )
    run_in_parallel(
        spark,
        *[partial(own.dimensions[dim].add, rows) for dim, rows in new_members.items()],
    )
    members = own.members()
    fact = project(build_fact(features, STAR, members), schema.FACT)
    # Recomputing broadcast joins is cheaper than materializing the facts.
    if not all(map(fits_broadcast, members.values())):
        fact = materialize(fact)
    Star(STAR, fact, members).require_keys()
    return fact


def upsert_features(features: DataFrame, own: MergedTables) -> Mapping[str, int]:
    """Upsert one fact per enriched listing, reading only the ids of existing facts."""
    with scratch_scope(own.spark):
        incoming_facts = materialize(
            _store_members_and_build_facts(features, ORDER, own)
        )
        matched_ids = own.fact.read(named_by=incoming_facts).select(
            ID, F.lit("replaced").alias(ACTION_COLUMN)
        )
        changes = incoming_facts.join(matched_ids, ID, "left").fillna(
            {ACTION_COLUMN: INSERTED}
        )
        return own.fact.apply(changes, (INSERTED, "replaced"))


def merge_into_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Merge the clean listings into a copy of the existing star schema, preserving surrogate keys.

    Unlike a rebuild, this retains older facts and keeps references to the keys valid. Ages are
    computed as of ``as_of_year``, which defaults to the current year. Returns one row per merged
    fact, with its attributes and this load's ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    warehouse = Warehouse(spark, output_dir)
    merged_tables = init_merged_star(data_dir, warehouse)
    features = with_features(inputs.clean(spark, data_dir), as_of_year)
    warehouse.record("star_merged", **upsert_features(features, merged_tables))
    denormalized = merged_tables.star().flatten().fillna({ACTION_COLUMN: "kept"})
    return denormalized.select(*schema.FACT.names, *STAR.attributes, ACTION_COLUMN)


def sync_star_from_staging(
    warehouse: Warehouse, aliases_path: str | None = None, as_of_year: int | None = None
) -> Star:
    """Clean the warehouse's entire staging table and update the facts that differ from the result.

    Any load can change the statistics used to impute missing values in other listings, so all
    listings are cleaned again. If ``aliases_path`` is omitted, the existing aliases are kept.
    """
    spark = warehouse.spark
    merged_tables = init_merged_star(warehouse.root, warehouse)
    if aliases_path:
        cleaning.store_aliases(warehouse, aliases_path)
    with logged_step("cleaning and star"), scratch_scope(spark):
        staged = inputs.staged(spark, merged_tables.root)
        aliases = inputs.aliases(spark, merged_tables.root)
        clean = cleaning.CleaningRun(staged, aliases, warehouse).store_clean_table(
            tables.COMPACT_PARQUET_OPTIONS
        )
        facts = _store_members_and_build_facts(
            with_features(clean, as_of_year), DATE_ORDER, merged_tables
        )
        counts = merged_tables.fact.align_with(facts)
    warehouse.record("star_updated", **counts)
    return inputs.star(spark, warehouse.root)


def run_incremental_load(
    feed: DataFrame,
    warehouse: Warehouse,
    aliases_path: str | None = None,
    as_of_year: int | None = None,
) -> Star:
    """Stage, clean and enrich one batch of raw records, then load it into the star schema.

    The warehouse may be empty, fully refreshed or the result of earlier loads. Surrogate keys never
    change, and the facts are the same however batches are split, ordered or replayed. If a load
    fails, the previous star stays readable, and the next successful load catches up.
    """
    with logged_step("staging"):
        table = init_merged_staging(warehouse.root, warehouse)
        upsert_feed(project(feed, schema.RAW), table, warehouse)
    return sync_star_from_staging(warehouse, aliases_path, as_of_year)


def _select_summary_columns(listings: DataFrame) -> DataFrame:
    return listings.select(
        ID, month_start(DATE).alias("month"), "ville", "transaction", "prix"
    )


def _summarize(listings: DataFrame) -> DataFrame:
    price_sum = (
        F.sum(F.col("prix").cast("decimal(20, 0)")).cast("double").alias("prix_sum")
    )
    return listings.groupBy(*_SUMMARY_KEYS).agg(
        F.count("*").alias("listings"), price_sum
    )


def update_monthly_summary(
    base_table: KeyedTable, batch: DataFrame, summary_path: str
) -> DataFrame:
    """Overwrite the month partitions affected by ``batch``, then upsert it into ``base_table``.

    Months that gain or lose a listing are recomputed rather than adjusted by a delta, so an
    interrupted update is safe to retry.
    """
    spark = batch.sparkSession
    batch = materialize(project(batch, _SUMMARY_INPUT_SCHEMA))
    replaced = _select_summary_columns(base_table.read(named_by=batch))
    incoming = _select_summary_columns(batch)
    affected_months = materialize(replaced.union(incoming).select("month").distinct())
    rewrite_flags = affected_months.withColumn("rewritten", F.lit(True))
    affected_rows = lookup(
        _select_summary_columns(base_table.read()), rewrite_flags, ["month"]
    ).filter("rewritten")
    retained = filter_by_keys(affected_rows.drop("rewritten"), batch, ID, "anti")
    recomputed = materialize(_summarize(retained.unionByName(incoming)))
    tables.save_partitioned(recomputed, summary_path, "month", keep_others=True)
    empty_months = [
        row.month
        for row in affected_months.subtract(recomputed.select("month")).collect()
    ]
    tables.clear_partitions(
        spark, summary_path, recomputed.schema, "month", empty_months
    )
    base_table.apply(batch.withColumn(ACTION_COLUMN, F.lit("loaded")), ["loaded"])
    summary = (
        spark.read.schema(recomputed.schema)
        .parquet(summary_path)
        .select(*recomputed.columns)
    )
    return lookup(summary, rewrite_flags, ["month"]).fillna({"rewritten": False})


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly summary from the clean listings.

    The first run writes the summary of the star schema and a base table of its input columns, into
    which every batch is upserted. After that, only months that gain or lose a listing are written.
    Returns one row per month, city and transaction, with its ``listings`` count, their ``prix_sum``
    and whether the month was ``rewritten`` by this load.
    """
    warehouse = Warehouse(spark, output_dir)
    summary_path = warehouse.path("reports", "monthly_summary")
    base_table = KeyedTable(
        spark, warehouse.path("history", "summarised"), _SUMMARY_INPUT_SCHEMA, ID
    )
    if not warehouse.history("summary_stored"):
        source_dir = _resolve_source_path(data_dir, warehouse, STAR.fact_table)
        base_table.replace(
            inputs.read_facts(
                spark, source_dir, DIM_DATE, DIM_LOCATION, DIM_TRANSACTION
            )
        )
        tables.save_partitioned(
            _summarize(_select_summary_columns(base_table.read())),
            summary_path,
            "month",
        )
        warehouse.record("summary_stored")
    return update_monthly_summary(
        base_table, inputs.clean(spark, data_dir), summary_path
    )
