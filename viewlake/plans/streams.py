"""Queries that keep tables current while the rows of the given tables arrive as a stream.

Each reads the table's Parquet files as a stream, processes what is there, and returns the
table that the stream maintains. The streams themselves, in :mod:`viewlake.streaming.refresh`,
can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.schemas import LANDING_LINE, SNAPSHOT
from viewlake.session import scratch_dir
from viewlake.streaming import refresh


def _table_files(folder: str, name: str) -> str:
    """A pattern for the table's path: a stream takes no path of a single file, but a pattern that matches one."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics kept current as snapshots arrive."""
    out = scratch_dir(spark, "incremental")
    snapshots = refresh.record_stream(spark, _table_files(folder, "traffic_snapshots"), SNAPSHOT)
    refresh.start_incremental_refresh(snapshots, f"{out}/daily_metrics", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/daily_metrics")


def stream_repo_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each repo's profile kept current as snapshots arrive."""
    out = scratch_dir(spark, "profile-stream")
    snapshots = refresh.record_stream(spark, _table_files(folder, "traffic_snapshots"), SNAPSHOT)
    refresh.start_repo_profile(snapshots, f"{out}/daily_metrics", f"{out}/profile", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/profile")


def stream_raw_lines_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics kept current as landing lines arrive."""
    out = scratch_dir(spark, "landing-refresh")
    lines = refresh.record_stream(spark, _table_files(folder, "snapshot_lines"), LANDING_LINE)
    refresh.start_landing_refresh(lines, f"{out}/daily_metrics", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/daily_metrics")


def stream_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable landing lines set aside as they arrive, each once."""
    out = scratch_dir(spark, "quarantine-stream")
    lines = refresh.record_stream(spark, _table_files(folder, "snapshot_lines"), LANDING_LINE)
    refresh.start_quarantine_stream(lines, f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/quarantine")
