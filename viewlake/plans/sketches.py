"""Approximate distinct counts and quantiles over the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import curate, sketches
from viewlake.sources.tables import traffic_snapshots


def approx_repo_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct repo days and repos in the snapshot feed."""
    return sketches.repo_day_count(traffic_snapshots(spark, folder))


def approx_distinct_repos_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of repos with traffic on each day."""
    return sketches.distinct_repos_per_day(traffic_snapshots(spark, folder))


def approx_daily_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each repo's curated daily views."""
    return sketches.count_quantiles(curate.daily_metrics(traffic_snapshots(spark, folder)))
