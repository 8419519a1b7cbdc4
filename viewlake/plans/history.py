"""Queries on the past of the curated daily table, and on what in the feed it still needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import curate, history, reports
from viewlake.plans.sqlparts import capture_time_sql, day_sql
from viewlake.session import scratch_dir
from viewlake.sources.files import replace_parquet
from viewlake.sources.tables import traffic_snapshots

RULES_FROM, RULES_UNTIL = dt.date(2024, 6, 1), dt.date(2024, 6, 30)


def daily_metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each curated repo day with the time it was valid, written as a table.

    :func:`viewlake.operators.history.daily_as_of` reads the daily table of a past moment from it.
    """
    return replace_parquet(history.daily_history(traffic_snapshots(spark, folder)), scratch_dir(spark, "daily-history"))


def propose_gate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Gate thresholds per repo that its daily table would have passed on every day of June 2024."""
    return history.proposed_rules(traffic_snapshots(spark, folder), RULES_FROM, RULES_UNTIL)


def thin_to(snapshots: DataFrame, target_uri: str) -> DataFrame:
    """Writes the snapshots that the daily table needs to ``target_uri``, and fails unless they curate to the same table."""
    thinned = replace_parquet(history.thin_snapshots(snapshots), target_uri)
    changes = reports.daily_changes(curate.daily_metrics(snapshots), curate.daily_metrics(thinned)).count()
    if changes:
        raise RuntimeError(f"the thinned snapshots change {changes} repo days")
    return thinned


def thin_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """A few of the snapshots that curate to the same daily table, none of which can be spared."""
    return thin_to(traffic_snapshots(spark, folder), scratch_dir(spark, "thinned-snapshots"))


# DuckDB statements of the same results.

_SEEN = f"SELECT repo, {day_sql('v.timestamp')} AS date, ct, v.count AS count, v.uniques AS uniques FROM (SELECT repo, {capture_time_sql()} AS ct, unnest(stats.views) AS v FROM traffic_snapshots)"

DAILY_METRICS_HISTORY_SQL = (
    "SELECT repo, date, count, uniques, ct AS valid_from, lead(ct) OVER k AS valid_to FROM ("
    "SELECT *, row_number() OVER k AS n, lag(count) OVER k AS old_count, lag(uniques) OVER k AS old_uniques FROM ("
    "SELECT repo, date, ct, max(max(count)) OVER k AS count, max(max(uniques)) OVER k AS uniques "
    f"FROM ({_SEEN}) GROUP BY repo, date, ct WINDOW k AS (PARTITION BY repo, date ORDER BY ct NULLS FIRST)) "
    "WINDOW k AS (PARTITION BY repo, date ORDER BY ct NULLS FIRST)) "
    "WHERE n = 1 OR count IS DISTINCT FROM old_count OR uniques IS DISTINCT FROM old_uniques "
    "WINDOW k AS (PARTITION BY repo, date ORDER BY ct NULLS FIRST)"
)

# The past table of each day is curated anew.
PROPOSE_GATE_RULES_SQL = (
    "SELECT repo, count(*) AS states, min(days) AS min_rows, min(low) - 1 AS count_floor, min(high) - 1 AS count_peak FROM ("
    "SELECT s, repo, count(*) AS days, min(count) AS low, max(count) AS high FROM ("
    f"SELECT s, repo, date, max(count) AS count FROM ({_SEEN}) JOIN (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS s) "
    "ON ct IS NULL OR CAST(ct AS DATE) <= s WHERE repo IS NOT NULL GROUP BY ALL) GROUP BY s, repo) WHERE low IS NOT NULL GROUP BY repo"
)
