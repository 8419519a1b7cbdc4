"""Reports over the curated snapshot feed and over the written gate reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import curate, reports
from viewlake.plans.jobs import captured, captured_daily_sql
from viewlake.plans.sqlparts import DAILY
from viewlake.sources.tables import table, traffic_snapshots

PUBLISHED_BEFORE = dt.date(2024, 6, 1)
KEPT_SINCE = dt.date(2024, 2, 1)
FORECAST_FROM = dt.date(2024, 6, 16)


def traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a repo drew more than twice its average daily views of the two weeks before."""
    return reports.traffic_spikes(curate.daily_metrics(traffic_snapshots(spark, folder)))


TRAFFIC_SPIKES_SQL = (
    "SELECT repo, date, count, days, total / days AS baseline FROM ("
    "SELECT repo, date, count, count(*) OVER w AS days, CAST(sum(count) OVER w AS DOUBLE) AS total "
    f"FROM ({DAILY}) WHERE repo IS NOT NULL AND date IS NOT NULL AND count IS NOT NULL "
    "WINDOW w AS (PARTITION BY repo ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) "
    "WHERE days >= 7 AND count * days > 2 * total"
)


def forecast_daily_views(spark: SparkSession, folder: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Each repo's expected daily views in the two weeks from ``as_of`` on, from the snapshots captured before."""
    known = captured(traffic_snapshots(spark, folder)).where(F.col("capture_date") < F.lit(as_of))
    return reports.forecast_views(curate.daily_metrics(known), as_of)


_HISTORY = (
    "SELECT repo, date, isodow(date) AS weekday, ln(1 + greatest(count, 0)) AS views, max(date) OVER (PARTITION BY repo) AS latest "
    f"FROM ({captured_daily_sql("CAST(CT AS DATE) < DATE '2024-06-16'")}) WHERE repo IS NOT NULL AND count IS NOT NULL AND date < DATE '2024-06-16'"
)

FORECAST_DAILY_VIEWS_SQL = (
    f"WITH h AS (SELECT * FROM ({_HISTORY}) WHERE latest - date < 182) "
    "SELECT r.repo, d.date, exp((coalesce(sum(h.views), 0) + r.average) / (count(h.views) + 1)) - 1 AS forecast "
    "FROM (SELECT repo, avg(views) AS average FROM h GROUP BY repo) r "
    "CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2024-06-16', DATE '2024-06-29', INTERVAL 1 DAY)) AS DATE) AS date) d "
    "LEFT JOIN h ON h.repo = r.repo AND h.weekday = isodow(d.date) GROUP BY r.repo, d.date, r.average"
)


def monthly_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly views per repo, per owner and overall, each beside the month before."""
    return reports.monthly_traffic(curate.daily_metrics(traffic_snapshots(spark, folder)))


_MONTHLY = (
    "SELECT date_trunc('month', date) AS start, CASE WHEN contains(repo, '/') THEN string_split(repo, '/')[1] END AS owner, "
    f"repo, coalesce(sum(count), 0) AS views FROM ({DAILY}) WHERE repo IS NOT NULL AND date IS NOT NULL GROUP BY ALL"
)
_LEVELS = (
    f"SELECT 'repo' AS level, start, owner, repo, 1 AS repos, views FROM ({_MONTHLY}) "
    f"UNION ALL SELECT 'owner', start, owner, NULL, count(*), sum(views) FROM ({_MONTHLY}) GROUP BY start, owner "
    f"UNION ALL SELECT 'all', start, NULL, NULL, count(*), sum(views) FROM ({_MONTHLY}) GROUP BY start"
)
MONTHLY_TRAFFIC_REPORT_SQL = (
    "SELECT a.level, strftime(a.start, '%Y-%m') AS month, a.owner, a.repo, a.repos::BIGINT AS repos, a.views::BIGINT AS views, "
    f"b.views::BIGINT AS previous_views FROM ({_LEVELS}) a LEFT JOIN ({_LEVELS}) b ON a.level = b.level "
    "AND a.owner IS NOT DISTINCT FROM b.owner AND a.repo IS NOT DISTINCT FROM b.repo AND b.start = a.start - INTERVAL 1 MONTH"
)


def diff_before_publish(spark: SparkSession, folder: str, published_before: dt.date = PUBLISHED_BEFORE, kept_since: dt.date = KEPT_SINCE) -> DataFrame:
    """What a full refresh would change in the published table once the oldest raw files have expired.

    The published table knows the snapshots captured before ``published_before``, the
    refresh those captured since ``kept_since``.
    """
    snapshots = captured(traffic_snapshots(spark, folder))
    published = curate.daily_metrics(snapshots.where(F.col("capture_date") < F.lit(published_before)))
    new = curate.daily_metrics(snapshots.where(F.col("capture_date") >= F.lit(kept_since)))
    return reports.daily_changes(published, new)


DIFF_BEFORE_PUBLISH_SQL = (
    "SELECT coalesce(o.repo, n.repo) AS repo, coalesce(o.date, n.date) AS date, "
    "CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'lost' ELSE 'changed' END AS change, "
    "o.count AS old_count, n.count AS new_count, o.uniques AS old_uniques, n.uniques AS new_uniques FROM "
    f"(SELECT *, 1 AS k FROM ({captured_daily_sql("CAST(CT AS DATE) < DATE '2024-06-01'")})) o FULL OUTER JOIN "
    f"(SELECT *, 1 AS k FROM ({captured_daily_sql("CAST(CT AS DATE) >= DATE '2024-02-01'")})) n "
    "ON o.repo IS NOT DISTINCT FROM n.repo AND o.date IS NOT DISTINCT FROM n.date "
    "WHERE o.k IS NULL OR n.k IS NULL OR o.count IS DISTINCT FROM n.count OR o.uniques IS DISTINCT FROM n.uniques"
)


def gate_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each publish run, the gate rules that failed in it and since when each has been failing."""
    return reports.gate_history(table(spark, folder, "gate_reports"))


_VERDICTS = (
    "SELECT run_id, rule_id, bool_and(coalesce(passed, false)) AS passed, any_value(started) AS run_at FROM "
    "(SELECT *, min(run_at) OVER (PARTITION BY run_id) AS started FROM gate_reports) GROUP BY run_id, rule_id"
)
GATE_HISTORY_SQL = (
    "SELECT run_id, run_at, rule_id, min(run_at) OVER (PARTITION BY rule_id, series) AS failing_since, "
    "row_number() OVER (PARTITION BY rule_id, series ORDER BY run_at, run_id) AS failed_runs FROM ("
    f"SELECT *, count(*) FILTER (WHERE passed) OVER (PARTITION BY rule_id ORDER BY run_at, run_id) AS series FROM ({_VERDICTS})) WHERE NOT passed"
)
