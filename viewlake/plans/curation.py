"""Curation queries over the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.dates import day_of
from viewlake.operators import curate
from viewlake.plans.sqlparts import DAILY, OBSERVATIONS, day_sql
from viewlake.sources.tables import traffic_snapshots

DEFAULT_REPO = "heliotrope-labs/atlas-core"


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How many views and unique visitors did each repo have on each day?"""
    return curate.daily_metrics(traffic_snapshots(spark, folder))


DAILY_METRICS_SQL = DAILY


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every snapshot's history, with the snapshot's repo."""
    return curate.observations(traffic_snapshots(spark, folder))


OBSERVATIONS_SQL = OBSERVATIONS


def snapshot_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's repo, capture text and header totals."""
    return curate.snapshot_headers(traffic_snapshots(spark, folder))


SNAPSHOT_HEADERS_SQL = "SELECT repo, timestamp, stats.count AS count, stats.uniques AS uniques FROM traffic_snapshots"


def repo_daily_metrics(spark: SparkSession, folder: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Curated daily metrics of one repo; the key filter reaches the Parquet scan."""
    return curate.daily_metrics(curate.for_repo(traffic_snapshots(spark, folder), repo))


REPO_DAILY_METRICS_SQL = f"SELECT * FROM ({DAILY}) WHERE repo = '{DEFAULT_REPO}'"


def observation_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Which calendar day each distinct element day text names, and how often it occurs."""
    obs = curate.observations(traffic_snapshots(spark, folder))
    return obs.groupBy("timestamp").agg(F.count(F.lit(1)).alias("observations")).select(
        "timestamp", day_of("timestamp").alias("date"), "observations"
    )


OBSERVATION_DATES_SQL = (
    f"SELECT timestamp, {day_sql('timestamp')} AS date, count(*) AS observations "
    f"FROM ({OBSERVATIONS}) GROUP BY timestamp"
)


def site_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views and summed unique visitors over all repos per day."""
    daily = curate.daily_metrics(traffic_snapshots(spark, folder))
    return daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("repos"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("views"),
        F.sum("uniques").cast("bigint").alias("uniques_sum"),
    )


SITE_DAILY_TOTALS_SQL = (
    f"SELECT date, count(*) AS repos, CAST(coalesce(sum(count), 0) AS BIGINT) AS views, "
    f"CAST(sum(uniques) AS BIGINT) AS uniques_sum FROM ({DAILY}) GROUP BY date"
)
