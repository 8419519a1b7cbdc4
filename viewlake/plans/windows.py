"""Trailing-window queries over the curated daily metrics of the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import curate, windows
from viewlake.plans.sqlparts import DAILY
from viewlake.sources.tables import traffic_snapshots

_TRAILING = "WINDOW w AS (PARTITION BY repo ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND CURRENT ROW)"
_DATED_DAILY = f"(SELECT * FROM ({DAILY}) WHERE date IS NOT NULL)"


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return curate.daily_metrics(traffic_snapshots(spark, folder))


def trailing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each curated repo day with the ordered values of its trailing fifteen calendar days."""
    return windows.trailing_history(_daily(spark, folder))


TRAILING_HISTORY_SQL = (
    "SELECT repo, date, count(*) OVER w AS days, min(date) OVER w AS first_day, "
    "list_sort(list({'date': date, 'count': count, 'uniques': uniques}) OVER w) AS history "
    f"FROM {_DATED_DAILY} {_TRAILING}"
)


def daily_metrics_trailing_total(spark: SparkSession, folder: str) -> DataFrame:
    """Curated views summed over the trailing fifteen calendar days, with the header estimate of visitors."""
    sums = windows.trailing_sums(_daily(spark, folder))
    return sums.select("repo", "date", "days", "total", windows.one_fifth(sums["uniques_sum"]).alias("uniques_estimate"))


DAILY_METRICS_TRAILING_TOTAL_SQL = (
    "SELECT repo, date, days, total, CAST(floor(uniques_sum / 5) AS BIGINT) AS uniques_estimate FROM ("
    "SELECT repo, date, count(*) OVER w AS days, coalesce(sum(count) OVER w, 0) AS total, "
    f"coalesce(sum(uniques) OVER w, 0) AS uniques_sum FROM {_DATED_DAILY} {_TRAILING})"
)


def window_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds of each repo's distinct visitors over the trailing fifteen days."""
    return windows.trailing_visitors(_daily(spark, folder))
