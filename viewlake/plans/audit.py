"""Audits of the raw snapshot feed and the repo registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import audit, curate
from viewlake.plans.sqlparts import DAILY, capture_time_sql, day_sql
from viewlake.sources.tables import daily_series, repo_registry, traffic_snapshots


def duplicate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot records that arrived more than once with identical content."""
    return audit.duplicate_snapshots(traffic_snapshots(spark, folder))


DUPLICATE_SNAPSHOTS_SQL = (
    "SELECT repo, timestamp, utcisonow, count(*) AS copies FROM traffic_snapshots "
    "GROUP BY timestamp, utcisonow, repo, path, stats HAVING count(*) >= 2"
)


def dedupe_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with exact repeats removed."""
    return audit.dedupe_snapshots(traffic_snapshots(spark, folder))


DEDUPE_SNAPSHOTS_SQL = "SELECT DISTINCT timestamp, utcisonow, repo, path, stats FROM traffic_snapshots"


def latest_snapshot_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Each repo's most recent snapshot: capture time, header count and history length."""
    return audit.latest_snapshot_per_repo(traffic_snapshots(spark, folder))


LATEST_SNAPSHOT_PER_REPO_SQL = (
    "SELECT repo, b.ct AS capture_time, b.sc AS stats_count, b.days AS days FROM ("
    "SELECT repo, max({'ct': ct, 'days': days, 'sc': sc}) AS b FROM ("
    f"SELECT repo, {capture_time_sql()} AS ct, coalesce(len(stats.views), 0) AS days, stats.count AS sc "
    "FROM traffic_snapshots) WHERE repo IS NOT NULL AND ct IS NOT NULL GROUP BY repo)"
)


def bad_observation_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per repo, elements with invalid, non-canonical or offset day texts."""
    return audit.bad_observation_dates(traffic_snapshots(spark, folder))


def raw_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality report on the raw feed."""
    return audit.raw_quality_summary(traffic_snapshots(spark, folder))


_ELEMENTS = "(SELECT repo, unnest(stats.views) AS e FROM traffic_snapshots)"

RAW_QUALITY_SUMMARY_SQL = (
    "SELECT (SELECT count(*) FROM traffic_snapshots) AS rows, "
    "(SELECT count(*) FROM traffic_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_snapshots)) AS repeat_rows, "
    "(SELECT count(*) FROM traffic_snapshots WHERE repo IS NULL) AS null_repo, "
    "(SELECT count(*) FROM traffic_snapshots WHERE stats IS NULL) AS null_stats, "
    "(SELECT count(*) FROM traffic_snapshots WHERE stats IS NOT NULL AND stats.views IS NULL) AS null_views, "
    "(SELECT count(*) FROM traffic_snapshots WHERE len(stats.views) = 0) AS empty_views, "
    f"(SELECT count(*) FROM {_ELEMENTS}) AS elements, "
    f"(SELECT count(*) FROM {_ELEMENTS} WHERE e IS NULL) AS null_elements, "
    f"(SELECT count(*) FROM {_ELEMENTS} WHERE e IS NOT NULL AND {day_sql('e.timestamp')} IS NULL) AS null_days, "
    f"(SELECT count(*) FROM {_ELEMENTS} WHERE e.count < 0) AS negative_counts, "
    f"(SELECT count(*) FROM {_ELEMENTS} WHERE e.uniques > e.count) AS uniques_over_count"
)


def snapshot_window_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of history lengths carried by snapshots."""
    return audit.snapshot_window_shape(traffic_snapshots(spark, folder))


SNAPSHOT_WINDOW_SHAPE_SQL = (
    "SELECT days, count(*) AS snapshots, count(DISTINCT repo) AS repos, coalesce(days BETWEEN 1 AND 15, false) AS normal "
    "FROM (SELECT CAST(len(stats.views) AS BIGINT) AS days, repo FROM traffic_snapshots) GROUP BY days"
)


def header_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per repo, snapshots whose header totals disagree with their history."""
    return audit.header_consistency(traffic_snapshots(spark, folder))


HEADER_CONSISTENCY_SQL = (
    "SELECT repo, count(*) AS snapshots, "
    "count(*) FILTER (WHERE hc IS NULL OR hc <> sc) AS count_mismatch, "
    "count(*) FILTER (WHERE hu IS NULL OR hu <> CAST(floor(su / 5.0) AS BIGINT)) AS uniques_mismatch FROM ("
    "SELECT repo, stats.count AS hc, stats.uniques AS hu, "
    "coalesce(list_sum(list_transform(stats.views, lambda e: coalesce(e.count, 0))), 0) AS sc, "
    "coalesce(list_sum(list_transform(stats.views, lambda e: coalesce(e.uniques, 0))), 0) AS su "
    "FROM traffic_snapshots WHERE stats IS NOT NULL) GROUP BY repo"
)


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per repo and day, how often the reported views were revised."""
    return audit.revision_summary(traffic_snapshots(spark, folder))


REVISION_SUMMARY_SQL = (
    "SELECT repo, date, count(*) AS observations, count(DISTINCT count) AS versions, min(count) AS min_count, "
    "max(count) AS max_count, count(DISTINCT count) > 1 AS revised FROM ("
    f"SELECT repo, {day_sql('e.timestamp')} AS date, e.count AS count FROM {_ELEMENTS} "
    "WHERE repo IS NOT NULL AND e IS NOT NULL) WHERE date IS NOT NULL GROUP BY repo, date"
)


def latest_wins_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Repo days where the latest snapshot's values differ from the curated maxima."""
    return audit.latest_wins_divergence(traffic_snapshots(spark, folder))


_TIMED = (
    f"(SELECT * FROM (SELECT repo, ct, {day_sql('e.timestamp')} AS date, e.count AS count, e.uniques AS uniques FROM "
    f"(SELECT repo, {capture_time_sql()} AS ct, unnest(stats.views) AS e FROM traffic_snapshots) "
    "WHERE repo IS NOT NULL AND ct IS NOT NULL) WHERE date IS NOT NULL)"
)

LATEST_WINS_DIVERGENCE_SQL = (
    "WITH t AS " + _TIMED + ", last AS (SELECT repo, date, max(ct) AS lct FROM t GROUP BY ALL), "
    "agg AS (SELECT t.repo, t.date, max(count) AS max_count, max(count) FILTER (WHERE ct = lct) AS latest_count, "
    "max(uniques) AS max_uniques, max(uniques) FILTER (WHERE ct = lct) AS latest_uniques "
    "FROM t JOIN last USING (repo, date) GROUP BY ALL) "
    "SELECT * FROM agg WHERE max_count IS DISTINCT FROM latest_count OR max_uniques IS DISTINCT FROM latest_uniques"
)


def unreported_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Curated repo days whose pair no single observation reported."""
    return audit.unreported_pairs(traffic_snapshots(spark, folder))


_DATED = (
    f"(SELECT repo, {day_sql('e.timestamp')} AS date, e.count AS count, e.uniques AS uniques FROM {_ELEMENTS})"
)

UNREPORTED_PAIRS_SQL = (
    f"WITH o AS {_DATED}, d AS (SELECT repo, date, max(count) AS count, max(uniques) AS uniques, count(*) AS observations "
    "FROM o GROUP BY ALL) SELECT repo, date, count, uniques, observations FROM d "
    "WHERE repo IS NOT NULL AND date IS NOT NULL AND count IS NOT NULL AND uniques IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM o WHERE o.repo = d.repo AND o.date = d.date AND o.count = d.count AND o.uniques = d.uniques)"
)


def uniques_over_count(spark: SparkSession, folder: str) -> DataFrame:
    """Curated repo days with more unique visitors than views."""
    return audit.uniques_over_count(traffic_snapshots(spark, folder))


UNIQUES_OVER_COUNT_SQL = (
    f"SELECT repo, date, max(count) AS count, max(uniques) AS uniques, coalesce(bool_or(uniques > count), false) AS reported "
    f"FROM {_DATED} GROUP BY ALL HAVING max(uniques) > max(count)"
)


def future_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Repo days reported ahead of time, and whether those reports decide the value."""
    return audit.future_observations(traffic_snapshots(spark, folder))


def select_version(spark: SparkSession, folder: str) -> DataFrame:
    """Provisional against settled values per repo and day."""
    return audit.select_version(traffic_snapshots(spark, folder))


def settle_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after each repo day its curated maximum was first reported."""
    return audit.settle_lag(traffic_snapshots(spark, folder))


SETTLE_LAG_SQL = (
    "WITH t AS " + _TIMED + ", m AS (SELECT repo, date, max(count) AS max_count, count(DISTINCT ct) AS captures FROM t GROUP BY ALL) "
    "SELECT m.repo, m.date, m.max_count, min(t.ct) AS first_reported, "
    "CAST(datediff('day', m.date, CAST(min(t.ct) AS DATE)) AS BIGINT) AS lag_days, m.captures "
    "FROM m JOIN t ON t.repo = m.repo AND t.date = m.date AND t.count = m.max_count "
    "GROUP BY m.repo, m.date, m.max_count, m.captures"
)


def revision_drift_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per repo and capture age: repo days already settled and the shortfall still to come."""
    return audit.revision_drift_by_age(traffic_snapshots(spark, folder))


REVISION_DRIFT_BY_AGE_SQL = (
    f"WITH e AS (SELECT repo, {day_sql('e.timestamp')} AS date, "
    f"datediff('day', {day_sql('e.timestamp')}, CAST({capture_time_sql()} AS DATE)) AS age, "
    "e.count AS count, e.uniques AS uniques FROM (SELECT *, unnest(stats.views) AS e FROM traffic_snapshots) "
    f"WHERE repo IS NOT NULL AND {capture_time_sql()} IS NOT NULL), "
    "a AS (SELECT repo, date, age, max(count) AS count, max(uniques) AS uniques FROM e WHERE age >= 0 GROUP BY ALL), "
    "g AS (SELECT a.repo, a.age, "
    "(SELECT max(b.count) FROM a b WHERE b.repo = a.repo AND b.date = a.date) - "
    "(SELECT max(b.count) FROM a b WHERE b.repo = a.repo AND b.date = a.date AND b.age <= a.age) AS count_gap, "
    "(SELECT max(b.uniques) FROM a b WHERE b.repo = a.repo AND b.date = a.date) - "
    "(SELECT max(b.uniques) FROM a b WHERE b.repo = a.repo AND b.date = a.date AND b.age <= a.age) AS uniques_gap FROM a) "
    "SELECT repo, CAST(age AS BIGINT) AS age, count(*) AS days, count(*) FILTER (WHERE count_gap = 0) AS count_settled_days, "
    "CAST(coalesce(sum(count_gap), 0) AS BIGINT) AS count_shortfall, max(count_gap) AS max_count_shortfall, "
    "count(*) FILTER (WHERE uniques_gap = 0) AS uniques_settled_days, CAST(coalesce(sum(uniques_gap), 0) AS BIGINT) AS uniques_shortfall, "
    "max(uniques_gap) AS max_uniques_shortfall FROM g GROUP BY repo, age"
)


def observation_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of observation lags behind their capture day."""
    return audit.observation_lag(traffic_snapshots(spark, folder))


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without any capture, per repo."""
    return audit.capture_gaps(traffic_snapshots(spark, folder))


def date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days inside each repo's curated range."""
    return audit.date_gaps(curate.daily_metrics(traffic_snapshots(spark, folder)))


DATE_GAPS_SQL = (
    "SELECT repo, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS BIGINT) AS days FROM ("
    f"SELECT repo, date, lag(date) OVER (PARTITION BY repo ORDER BY date) AS prev FROM ({DAILY}) "
    "WHERE repo IS NOT NULL AND date IS NOT NULL) WHERE date - prev > 1"
)


def entity_storage_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per-repo storage path, with flags for hidden and lossy paths."""
    return audit.entity_storage_paths(traffic_snapshots(spark, folder))


def format_capture_times(spark: SparkSession, folder: str) -> DataFrame:
    """Capture time and whether its two written forms agree, per snapshot."""
    return audit.format_capture_times(traffic_snapshots(spark, folder))


def stale_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Registered repos whose capture stopped or never started by the as-of day."""
    return audit.stale_repos(repo_registry(spark, folder), traffic_snapshots(spark, folder))


def unregistered_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Feed repos missing from the registry."""
    return audit.unregistered_repos(traffic_snapshots(spark, folder), repo_registry(spark, folder))


UNREGISTERED_REPOS_SQL = (
    "SELECT s.repo, count(*) AS snapshots, "
    "EXISTS (SELECT 1 FROM repo_registry r WHERE lower(trim(r.repo)) = lower(trim(s.repo))) AS near_match "
    "FROM traffic_snapshots s WHERE s.repo IS NOT NULL AND s.repo NOT IN (SELECT repo FROM repo_registry) GROUP BY s.repo"
)


def repo_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys differing only in case or surrounding white space."""
    return audit.repo_case_collisions(traffic_snapshots(spark, folder), repo_registry(spark, folder))


def before_start_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations dated before their repo's registered start."""
    return audit.before_start_observations(traffic_snapshots(spark, folder), repo_registry(spark, folder))


def repo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and how much data each registered repo has in the feed and the export."""
    return audit.repo_coverage(repo_registry(spark, folder), traffic_snapshots(spark, folder), daily_series(spark, folder))


REPO_COVERAGE_SQL = (
    "SELECT r.repo, coalesce(a.n, 0) AS snapshot_days, coalesce(b.n, 0) AS series_days, "
    "coalesce(a.n, 0) > 0 OR coalesce(b.n, 0) > 0 AS has_data FROM repo_registry r "
    f"LEFT JOIN (SELECT repo, count(*) AS n FROM ({DAILY}) WHERE date IS NOT NULL GROUP BY repo) a ON a.repo = r.repo "
    "LEFT JOIN (SELECT repo, count(DISTINCT date) AS n FROM daily_series WHERE date IS NOT NULL GROUP BY repo) b ON b.repo = r.repo"
)
