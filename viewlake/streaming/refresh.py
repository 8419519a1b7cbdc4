"""Keeping curated tables current as snapshot files arrive, with Structured Streaming.

Every stream reads files with a declared schema and records the files it has
processed in its checkpoint, so a restart resumes after the last committed
batch. There is no watermark: a revision of any age may still raise a maximum,
so nothing is dropped for lateness.

The curated table is itself the state. Each micro-batch curates only its own
snapshots and merges them into the table by larger value per (repo, date). That
merge is idempotent, so the at-least-once replay of a batch after a failure
cannot change the result, and any split of the arrivals into batches ends in
the same table as one full curation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewlake.operators import curate, landing, quality
from viewlake.schemas import SNAPSHOT
from viewlake.sources.files import replace_parquet, restore_table, tree_pattern, without_spark_files
from viewlake.sources.landing import MAX_FILE_AGE
from viewlake.sources.months import month_table_exists, read_months


def merge_into(table_uri: str, batch_daily: DataFrame, by_month: bool = False) -> DataFrame:
    """Merges a batch's daily metrics into the Parquet table (created on first use) and republishes it.

    With ``by_month`` it is a month table (see :mod:`viewlake.sources.months`): a batch
    rewrites only the months it touches, so the cost of a batch follows the batch, not the table.
    """
    from viewlake.plans.jobs import refresh_months, write_by_month

    spark = batch_daily.sparkSession
    if by_month:
        if not month_table_exists(spark, table_uri):
            return write_by_month(batch_daily, table_uri)
        refresh_months(table_uri, batch_daily)
        return read_months(spark, table_uri)
    if restore_table(spark, table_uri):
        merged = curate.merge_max(spark.read.parquet(table_uri), batch_daily).drop("updated")
    else:
        merged = batch_daily
    return replace_parquet(merged, table_uri)


def _reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    # No file is too old to count: a late file may still raise a maximum.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def snapshot_stream(spark: SparkSession, input_uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New snapshot files (JSON Lines) below ``input_uri``, at any depth, as a stream with the declared schema.

    It finds the same files as :func:`viewlake.sources.files.scan_json_recursive`, those of
    repos such as ``org/.github`` included.
    """
    return without_spark_files(_reader(spark, SNAPSHOT, max_files_per_trigger).json(tree_pattern(input_uri)))


def record_stream(spark: SparkSession, uri: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records that arrive as Parquet files below ``uri``, such as snapshots or numbered landing lines."""
    return _reader(spark, schema, max_files_per_trigger).parquet(uri)


def _start(stream: DataFrame, handle, checkpoint_uri: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_uri)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_refresh(snapshots: DataFrame, table_uri: str, checkpoint_uri: str, available_now: bool = True, by_month: bool = False) -> StreamingQuery:
    """Keeps the daily metrics table at ``table_uri`` current with a stream of snapshots.

    ``by_month`` keeps a month table, of which each batch rewrites only the months it touches (see :func:`merge_into`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(table_uri, curate.daily_metrics(batch), by_month)

    return _start(snapshots, handle, checkpoint_uri, available_now)


def start_repo_profile(snapshots: DataFrame, table_uri: str, profile_uri: str, checkpoint_uri: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the daily table current and republishes every repo's profile after each batch.

    A repo's row count needs its distinct days, which a batch alone cannot
    know, so the profile is recomputed from the merged daily table (one row
    per repo and day, far smaller than the raw feed).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = merge_into(table_uri, curate.daily_metrics(batch))
        replace_parquet(quality.repo_profile(daily), profile_uri)

    return _start(snapshots, handle, checkpoint_uri, available_now)


def start_landing_refresh(lines: DataFrame, table_uri: str, checkpoint_uri: str, available_now: bool = True, by_month: bool = False) -> StreamingQuery:
    """Keeps daily metrics current with a stream of landing lines; staged copies are left out.

    ``lines`` comes from :func:`viewlake.sources.landing.stream_landing_files` or :func:`record_stream`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(table_uri, curate.daily_metrics(landing.snapshots(landing.traffic_files_only(batch))), by_month)

    return _start(lines, handle, checkpoint_uri, available_now)


def start_quarantine_stream(lines: DataFrame, quarantine_uri: str, checkpoint_uri: str, available_now: bool = True) -> StreamingQuery:
    """Appends the unusable lines of a stream of landing lines to the quarantine table, each line once.

    The stream's state remembers the file and number of every quarantined line (not of
    usable ones), so a file that arrives again adds nothing. The Parquet sink's commit
    log makes every appended file visible exactly once, restarts included.
    """
    writer = (
        landing.quarantined(lines)
        .dropDuplicates(["file_uri", "line_no"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_uri)
        .option("checkpointLocation", checkpoint_uri)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
