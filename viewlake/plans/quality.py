"""Quality checks and gates over the curated daily metrics of the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import curate, quality
from viewlake.plans.curation import DEFAULT_REPO
from viewlake.plans.sqlparts import DAILY
from viewlake.sources.tables import gate_rules, traffic_snapshots


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return curate.daily_metrics(traffic_snapshots(spark, folder))


def repo_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, count extremes and first and last day of each repo's curated series."""
    return quality.repo_profile(_daily(spark, folder))


REPO_PROFILE_SQL = (
    f"SELECT repo, count(*) AS rows, min(count) AS min_count, max(count) AS max_count, "
    f"min(date) AS first_date, max(date) AS last_date FROM ({DAILY}) GROUP BY repo"
)


def check_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_min_rows(_daily(spark, folder))


def check_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_exact_rows(_daily(spark, folder))


def check_min_le_max(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_min_le_max(_daily(spark, folder))


def check_floor(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_floor(_daily(spark, folder))


def check_peak(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_peak(_daily(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_range(_daily(spark, folder))


_PER_REPO = f"FROM ({DAILY}) WHERE repo IS NOT NULL GROUP BY repo"
CHECK_MIN_ROWS_SQL = f"SELECT repo, count(*) AS rows, count(*) >= 90 AS passed {_PER_REPO}"
CHECK_EXACT_ROWS_SQL = f"SELECT repo, count(*) AS rows, count(*) = 115 AS passed {_PER_REPO}"
CHECK_MIN_LE_MAX_SQL = (
    f"SELECT repo, min(count) AS min_count, max(count) AS max_count, "
    f"coalesce(min(count) <= max(count), false) AS passed {_PER_REPO}"
)
CHECK_FLOOR_SQL = f"SELECT repo, min(count) AS min_count, coalesce(min(count) > 0, false) AS passed {_PER_REPO}"
CHECK_PEAK_SQL = f"SELECT repo, max(count) AS max_count, coalesce(max(count) > 500, false) AS passed {_PER_REPO}"
CHECK_DATE_RANGE_SQL = (
    f"SELECT repo, min(date) AS first_date, max(date) AS last_date, "
    f"coalesce(min(date) = DATE '2022-05-31' AND max(date) = DATE '2022-09-22', false) AS passed {_PER_REPO}"
)


def gate_all_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The four-check gate for every repo at once, in one pass."""
    return quality.gate_all_repos(_daily(spark, folder))


_CHECKS = (
    "coalesce(rows >= {mr}, false) AS min_rows_ok, coalesce(min_count <= max_count, false) AS min_le_max_ok, "
    "coalesce(min_count > {fl}, false) AS floor_ok, coalesce(max_count > {pk}, false) AS peak_ok, "
    "coalesce(rows >= {mr}, false) AND coalesce(min_count <= max_count, false) AND "
    "coalesce(min_count > {fl}, false) AND coalesce(max_count > {pk}, false) AS passed"
)

GATE_ALL_REPOS_SQL = (
    "SELECT repo, rows, min_count, max_count, " + _CHECKS.format(mr=90, fl=0, pk=500) +
    f" FROM (SELECT repo, count(*) AS rows, min(count) AS min_count, max(count) AS max_count {_PER_REPO})"
)


def gate_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured gate rule judged against its repo's curated series."""
    return quality.gate_rules_report(traffic_snapshots(spark, folder), gate_rules(spark, folder))


GATE_RULES_REPORT_SQL = (
    "SELECT rule_id, repo, rows, min_count, max_count, "
    + _CHECKS.format(mr="coalesce(r_min_rows, 90)", fl="coalesce(r_floor, 0)", pk="coalesce(r_peak, 500)")
    + " FROM (SELECT r.rule_id, r.repo, coalesce(p.rows, 0) AS rows, p.min_count, p.max_count, "
    "r.min_rows AS r_min_rows, r.count_floor AS r_floor, r.count_peak AS r_peak "
    "FROM gate_rules r LEFT JOIN (SELECT repo, count(*) AS rows, min(count) AS min_count, max(count) AS max_count "
    f"FROM ({DAILY}) GROUP BY repo) p ON r.repo = p.repo)"
)


def validate_repo_gate(spark: SparkSession, folder: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """One repo's gate report; the repo filter is pushed into the scan."""
    snaps = curate.for_repo(traffic_snapshots(spark, folder), repo)
    return quality.validate_repo(curate.daily_metrics(snaps), repo)


VALIDATE_REPO_GATE_SQL = (
    f"SELECT '{DEFAULT_REPO}' AS repo, rows, min_count, max_count, " + _CHECKS.format(mr=90, fl=0, pk=500) +
    f" FROM (SELECT count(*) AS rows, min(count) AS min_count, max(count) AS max_count FROM ({DAILY}) "
    f"WHERE repo = '{DEFAULT_REPO}')"
)
