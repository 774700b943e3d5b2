"""Ingestion of delivered impression files into the stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, when

from tablewright.functions.timecodes import day_code
from tablewright.operators.cleaning import deduplicate_rows
from tablewright.operators.merging import latest_by_key, upsert
from tablewright.plans.ads.impressions import (
    IMPRESSION_FILE_LAYOUT,
    LABEL,
    deliveries_path,
    log_path,
    read_deliveries,
    read_log,
    read_stored_log,
)
from tablewright.plans.results import JobResult
from tablewright.sources.lines import filter_body_lines, is_blank, read_numbered_lines
from tablewright.sources.records import with_fields
from tablewright.sources.tables import overwrite_table
from tablewright.sources.validation import (
    header_matches,
    numeric_parse_error,
    field_count_error,
)
from tablewright.workspace import cut_lineage, scratch_path

_QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line")
_REJECTION_REASONS = ("short", "long", "bad_number", "bad_label")


def convert_deliveries(spark: SparkSession, deliveries: str, target: str) -> JobResult:
    """Convert delivered impression files to typed Parquet, so later runs do not have to reparse the text."""
    return JobResult(overwrite_table(read_deliveries(spark, deliveries), target))


def validate_deliveries(
    spark: SparkSession, deliveries: str, quarantine: str
) -> JobResult:
    """Validate impression files against the schema and quarantine malformed lines.

    The result reports whether each file's header is valid, and counts its other lines under the first
    matching category: blank, short, long, bad number, bad label or good.
    """
    lines = read_numbered_lines(spark, deliveries)
    label_error = expr(
        f"CASE WHEN {IMPRESSION_FILE_LAYOUT.value_sql(LABEL)} IN (0, 1) THEN NULL ELSE 'bad_label' END"
    )
    validated = with_fields(
        filter_body_lines(lines, header=True), IMPRESSION_FILE_LAYOUT
    ).withColumn(
        "reason",
        coalesce(
            field_count_error(IMPRESSION_FILE_LAYOUT),
            numeric_parse_error(IMPRESSION_FILE_LAYOUT),
            label_error,
        ),
    )
    rejected = _write_quarantine(validated, quarantine).select("file_name", "reason")

    # Count rejected lines from the quarantine table to avoid parsing the input twice.
    line_type = when(
        col("line_no") == 1, when(header_matches(IMPRESSION_FILE_LAYOUT), "header")
    ).when(is_blank(), "blank")
    classified = lines.select(
        "file_name", line_type.otherwise("record").alias("kind")
    ).union(rejected)
    summary = classified.groupBy("file_name").agg(
        expr("count_if(kind = 'header') > 0").alias("header_ok"),
        *(
            count_if(col("kind") == name).alias(f"n_{name}")
            for name in ("blank", *_REJECTION_REASONS)
        ),
        (
            count_if(col("kind") == "record")
            - count_if(col("kind").isin(*_REJECTION_REASONS))
        ).alias("n_good"),
    )
    return JobResult(summary)


def store_by_day(
    spark: SparkSession, log: str, target: str, compact: bool = False
) -> JobResult:
    """Rewrite the impression log partitioned by day, and count the rows, distinct IDs and clicks written.

    Rows without a valid time code go to a separate partition. By default the write needs no shuffle;
    ``compact`` adds a rebalance to produce evenly sized files while still splitting skewed days.
    """
    impressions = read_log(spark, log).withColumn("day_code", day_code(col("hour")))
    written = overwrite_table(
        impressions.hint("rebalance", "day_code") if compact else impressions,
        target,
        ["day_code"],
    )
    # Pre-aggregate by ID to spread a skewed day over many tasks.
    counts_by_id = written.groupBy("day_code", "id").agg(
        count("*").alias("n_rows"), count_if(col(LABEL) == 1).alias("n_clicks")
    )
    daily_counts = counts_by_id.groupBy("day_code").agg(
        F.sum("n_rows").alias("n_rows"),
        count("id").alias("n_ids"),
        F.sum("n_clicks").alias("n_clicks"),
    )
    return JobResult(daily_counts)


def merge_deliveries(
    spark: SparkSession, log: str, deliveries: str, target: str, quarantine: str
) -> JobResult:
    """Upsert deliveries by ID into a new copy of the log, so late-arriving clicks replace the stored records.

    The last record per ID in file order replaces all stored rows for that ID. Lines with no ID or the wrong
    field count are quarantined. The inputs are not modified, so an interrupted run is safe to retry.
    """
    lines = with_fields(
        filter_body_lines(read_numbered_lines(spark, deliveries), header=True),
        IMPRESSION_FILE_LAYOUT,
    )
    is_missing_id = isnull(expr(IMPRESSION_FILE_LAYOUT.value_sql("id")))
    validated = lines.withColumn(
        "reason",
        coalesce(
            field_count_error(IMPRESSION_FILE_LAYOUT), when(is_missing_id, "no_id")
        ),
    )
    audit_columns = (
        "file_name",
        "line_no",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
    )
    records = cut_lineage(
        validated.selectExpr(*IMPRESSION_FILE_LAYOUT.record_sql(), *audit_columns)
    )
    _write_quarantine(records, quarantine)

    latest = latest_by_key(
        records.filter("reason IS NULL"), "id", ["file_name", "line_no"]
    )
    updates = latest.select(*IMPRESSION_FILE_LAYOUT.schema.names)
    return JobResult(
        overwrite_table(upsert(read_log(spark, log), updates, "id"), target)
    )


def _write_quarantine(validated: DataFrame, path: str) -> DataFrame:
    return overwrite_table(
        validated.filter("reason IS NOT NULL").select(*_QUARANTINE_COLUMNS), path
    )


def converted_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`convert_deliveries` and return the records read back from its Parquet output."""
    return convert_deliveries(
        spark, deliveries_path(tables), scratch_path(spark, "impressions")
    ).rows


def delivery_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`validate_deliveries` and return its per-file counts."""
    return validate_deliveries(
        spark, deliveries_path(tables), scratch_path(spark, "quarantine")
    ).rows


def daily_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`store_by_day` and return its per-day counts."""
    return store_by_day(
        spark, log_path(tables), scratch_path(spark, "impressions-by-day")
    ).rows


def merged_log(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`merge_deliveries` and return the merged log."""
    target = scratch_path(spark, "impressions")
    quarantine = scratch_path(spark, "quarantine")
    return merge_deliveries(
        spark, log_path(tables), deliveries_path(tables), target, quarantine
    ).rows


def distinct_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the log without exact duplicates. Rows that share an ID but differ in any column are kept."""
    return deduplicate_rows(read_stored_log(spark, tables))
