"""Queries over the repo registry: start dates, key parts, date ranges, spines, sample values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import registry
from viewlake.plans.sqlparts import strict_date_sql
from viewlake.sources.tables import repo_registry


def parse_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry row's start date text, the date it names and whether it is valid."""
    return registry.parse_start_dates(repo_registry(spark, folder))


PARSE_START_DATES_SQL = (
    f"SELECT repo, start_date AS start_text, {strict_date_sql('start_date')} AS start_date, "
    f"{strict_date_sql('start_date')} IS NOT NULL AS valid FROM repo_registry"
)


_HAS_SLASH = "strpos(repo, '/') > 0"
SPLIT_REPO_KEY_SQL = (
    f"SELECT repo, CASE WHEN {_HAS_SLASH} THEN split_part(repo, '/', 1) END AS owner, "
    f"CASE WHEN {_HAS_SLASH} THEN split_part(repo, '/', 2) END AS name, "
    "CAST(len(string_split(repo, '/')) AS BIGINT) AS segments, "
    f"CASE WHEN {_HAS_SLASH} THEN split_part(repo, '/', 1) || '/' || split_part(repo, '/', 2) END AS rebuilt, "
    f"{_HAS_SLASH} AS valid, len(string_split(repo, '/')) > 2 AS lost FROM repo_registry"
)


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered repo and day of June 2024 on which it already existed."""
    return registry.calendar_spine(repo_registry(spark, folder))


_STARTED = (
    f"(SELECT repo, start FROM (SELECT repo, {strict_date_sql('start_date')} AS start FROM repo_registry) "
    "WHERE start IS NOT NULL)"
)
_CLAMPED = (
    "(SELECT repo, start, greatest(start, DATE '2024-06-01') AS lo, least(DATE '2024-06-30', DATE '2024-06-30') AS hi "
    f"FROM {_STARTED})"
)
CALENDAR_SPINE_SQL = (
    "SELECT repo, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day "
    f"FROM {_CLAMPED} WHERE lo <= hi"
)


CLAMP_DATE_RANGES_SQL = (
    "SELECT repo, lo, hi, CAST(CASE WHEN lo <= hi THEN hi - lo + 1 ELSE 0 END AS BIGINT) AS days, "
    f"greatest(start, lo - 14) AS window_start FROM {_CLAMPED}"
)
