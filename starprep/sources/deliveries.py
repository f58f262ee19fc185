"""Parse and validate untrusted CSV deliveries.

Files are read as text, so Spark can split large files across tasks and a malformed line does not
affect other records. Line DataFrames have ``file_name``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import csv_fields
from starprep.functions.columns import all_not_null
from starprep.functions.csv_fields import null_if_missing, split_fields
from starprep.operators.joins import lookup
from starprep.operators.ordering import RunningAggregate, with_running_aggregates
from starprep.operators.rows import SchemaError
from starprep.runtime import log, materialize, materialize_with_count
from starprep.sources import files
from starprep.sources.file_order import file_block_columns, number_rows

# Split lines on LF only; a trailing CR is stripped from each record.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
TEXT_SCHEMA = "value string"

_BYTE_ORDER_MARK = "\ufeff"
_REJECTED_COLUMNS = ("file_name", "line_no", "line_text", "reason")
_MAX_REPORTED_FILES = 5

# A quoted field spanning more lines than this is malformed, and its opening line is rejected.
_MAX_RECORD_LINES = 100_000


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder``, with file metadata but no line numbers."""
    warn_of_hidden_files(spark, folder)
    reader = spark.read.schema(TEXT_SCHEMA).options(**TEXT_OPTIONS)
    return add_line_metadata(reader.format("text").load(folder))


def warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Warn about hidden CSV files directly in ``folder``, which Spark skips as incomplete uploads."""
    fs, pattern = files.resolve_hadoop_path(
        spark, files.join(folder, "[_.]*.{csv,CSV,csv.gz}")
    )
    hidden_files = fs.globStatus(pattern) or []
    if hidden_files:
        names = [
            hidden_files[i].getPath().getName()
            for i in range(min(len(hidden_files), _MAX_REPORTED_FILES))
        ]
        log.warning(
            "%d files are not loaded while named like %s",
            len(hidden_files),
            ", ".join(names),
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder``, with a global row number in ``row_ord``."""
    return number_rows(_strip_carriage_returns(scan_lines(spark, folder)))


def add_line_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file metadata required by `number_rows` to a batch or streaming text source."""
    return text_df.select(F.col("value").alias("line_text"), *file_block_columns())


def parse_records(
    located: DataFrame, fields: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the output of `add_line_metadata` into accepted records and rejected lines.

    The header is ignored, and each remaining line is mapped to ``fields`` by position. Records
    contain those fields as strings, plus ``row_ord``; missing trailing fields are null.
    Rejected lines have a ``reason``: ``broken_quoting``, ``too_many_fields`` or ``missing_id``.
    Empty lines are dropped. Each line is parsed once, even if the outputs are read repeatedly.
    """
    positions = {name: F.lit(position) for position, name in enumerate(fields)}
    return _split_accepted_rejected(
        number_rows(_validate_records(located, positions, F.lit(len(fields)), key))
    )


def parse_by_header(
    located: DataFrame, fields: Sequence[str], key: str, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse like `parse_records`, but map columns by file header and allow multiline quoted fields.

    Fields missing from a file are null, and a ``row_ord`` input column overrides the file order.
    Raises `SchemaError` if a header is missing ``key`` or a ``required`` field, or contains a
    duplicate or unknown column.
    """
    lines_df = number_rows(located).withColumn(
        "_file", F.col("row_ord") - F.col("line_no")
    )
    known_columns = [*fields, "row_ord"]
    layouts_df = _parse_header_layouts(lines_df, known_columns, [key, *required])
    records_df = lookup(
        _join_quoted_lines(lines_df), layouts_df, ["_file"], match_nulls=False
    )
    positions = {
        name: F.col("_places")[i] for i, name in enumerate([*fields, "_stated_order"])
    }
    validated_df = _validate_records(records_df, positions, F.col("_width"), key)
    order = F.coalesce(F.col("_stated_order").try_cast("bigint"), "row_ord")
    return _split_accepted_rejected(
        materialize(
            validated_df.select(*_REJECTED_COLUMNS, *fields, order.alias("row_ord"))
        )
    )


def audit_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Check each file's header and count its empty, malformed, short, complete and long lines."""
    header = ",".join(fields)
    is_header = F.col("line_no") == 1
    text = F.col("line_text")
    width = F.when(text == "", 0).otherwise(
        F.coalesce(F.array_size(split_fields(text)), F.lit(-1))
    )
    line_stats_df = lines_df.select(
        "file_name",
        (is_header & text.isin(header, _BYTE_ORDER_MARK + header)).alias("header_ok"),
        F.when(~is_header, width).alias("width"),
    )
    width = F.col("width")
    return line_stats_df.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        F.count_if(width == 0).alias("empty_lines"),
        F.count_if(width < 0).alias("broken_lines"),
        F.count_if(width.between(1, len(fields) - 1)).alias("short_lines"),
        F.count_if(width == len(fields)).alias("full_lines"),
        F.count_if(width > len(fields)).alias("long_lines"),
    )


def _strip_carriage_returns(lines_df: DataFrame) -> DataFrame:
    line = F.col("line_text")
    stripped = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines_df.withColumn("line_text", stripped)


def _validate_records(
    records_df: DataFrame, positions: Mapping[str, Column], width: Column, key: str
) -> DataFrame:
    """Extract fields by position and add a rejection ``reason``. Keep raw text only if rejected."""
    reason = (
        F.when(F.col("_fields").isNull(), "broken_quoting")
        .when(F.size("_fields") > width, "too_many_fields")
        .when(F.col(key).isNull(), "missing_id")
    )
    return (
        _strip_carriage_returns(records_df)
        .withColumn("_fields", split_fields("line_text"))
        .withColumns(
            {
                name: null_if_missing(F.get("_fields", position))
                for name, position in positions.items()
            }
        )
        .withColumns(
            {
                "reason": reason,
                "line_text": F.when(all_not_null(reason), F.col("line_text")),
            }
        )
        .drop("_fields")
    )


def _split_accepted_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    body_df = validated_df.filter(F.col("line_no") != 1)
    accepted_df = body_df.filter(~all_not_null("reason")).drop("line_text", "reason")
    return accepted_df, body_df.filter(
        all_not_null("reason") & (F.col("line_text") != "")
    ).select(*_REJECTED_COLUMNS)


def _parse_header_layouts(
    lines_df: DataFrame, known_columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Validate the headers and return the column layout of each ``_file``.

    ``_width`` is the column count, and ``_places`` holds each known column's index (-1 if absent).
    """
    names = split_fields(F.ltrim("line_text", F.lit(_BYTE_ORDER_MARK))).alias("names")
    first_lines_df = _strip_carriage_returns(lines_df.filter(F.col("line_no") == 1))
    headers_df = first_lines_df.select("_file", "file_name", names)
    is_valid = F.coalesce(
        (
            F.array_size(F.array_intersect("names", F.lit(list(known_columns))))
            == F.array_size("names")
        )
        & (F.array_size(F.array_except(F.lit(list(required)), "names")) == 0),
        F.lit(False),
    )
    headers_df, invalid_count = materialize_with_count(headers_df, where=~is_valid)
    if invalid_count:
        sample_rows = (
            headers_df.filter(~is_valid).orderBy("_file").take(_MAX_REPORTED_FILES)
        )
        raise SchemaError(
            f"{invalid_count} headers lack one of {sorted(set(required))} or have a column that is "
            f"unknown or repeated, such as {[(row.file_name, row.names) for row in sample_rows]}"
        )
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in known_columns]
    )
    return headers_df.select(
        "_file", F.size("names").alias("_width"), positions.alias("_places")
    )


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record at the first line's position.

    Only the few lines with an odd number of quotes can start or end a multiline record, so only
    those are sorted. A line that can only open or only close a field sets the quote state; a line
    that can do either toggles it. This prevents a truncated record from corrupting other records.
    """
    text = F.col("line_text")
    is_toggle = F.col("opens") & F.col("closes")
    boundaries_df, boundary_count = materialize_with_count(
        lines_df.filter(csv_fields.has_unbalanced_quotes(text)).select(
            "_file",
            "row_ord",
            csv_fields.opens_quoted_field(text).alias("opens"),
            csv_fields.closes_quoted_field(text).alias("closes"),
        )
    )
    if not boundary_count:
        return lines_df

    def with_file_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df, aggregates, ["row_ord"], ["_file"], boundary_count
        )

    parity = (F.col("opens").cast("int") + F.col("turned")).alias("parity")
    boundaries_df = with_file_aggregates(
        materialize(
            with_file_aggregates(
                boundaries_df, turned=RunningAggregate("sum", is_toggle.cast("int"))
            )
        ),
        settled=RunningAggregate(
            "max", F.when(~is_toggle, F.struct("row_ord", parity))
        ),
        next=RunningAggregate("min", F.struct("row_ord", "closes"), "after"),
    )
    is_open = (F.col("turned") + F.coalesce("settled.parity", F.lit(0))) % 2 == 1
    has_closing_quote = F.col("next.closes") & (
        F.col("next.row_ord") - F.col("row_ord") < _MAX_RECORD_LINES
    )
    spans_df = boundaries_df.filter(is_open & has_closing_quote).select(
        F.col("row_ord").alias("_first"),
        F.explode(F.sequence("row_ord", "next.row_ord")).alias("row_ord"),
    )
    tagged_df = lookup(lines_df, materialize(spans_df), ["row_ord"], match_nulls=False)
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_ord", "line_text")))[
        "line_text"
    ]
    merged_df = (
        tagged_df.filter(all_not_null("_first"))
        .groupBy("_first", "_file", "file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
        .withColumnRenamed("_first", "row_ord")
    )
    return (
        tagged_df.filter(~all_not_null("_first")).drop("_first").unionByName(merged_df)
    )
