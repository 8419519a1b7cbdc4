"""Queries over the exported daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import series, windows
from viewlake.sources.tables import daily_series


def clean_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """The current exported row of each repo day, its number of exports and whether its values are valid."""
    return series.clean_series(daily_series(spark, folder))


_DATED_SERIES = "(SELECT * FROM daily_series WHERE date IS NOT NULL)"
_NEWEST = "exported_at DESC, count DESC NULLS LAST, uniques DESC NULLS LAST"
_OLDEST = "exported_at ASC, count DESC NULLS LAST, uniques DESC NULLS LAST"

# The current row of every (repo, date) and its number of exported rows.
CURRENT_SERIES = (
    "SELECT repo, date, count, uniques, exported_at, versions FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY repo, date ORDER BY {_NEWEST}) AS rn, "
    f"count(*) OVER (PARTITION BY repo, date) AS versions FROM {_DATED_SERIES}) WHERE rn = 1"
)

CLEAN_DAILY_SERIES_SQL = (
    "SELECT repo, date, count, uniques, exported_at, versions, "
    "coalesce(count IS NOT NULL AND uniques IS NOT NULL AND count >= 0 AND uniques <= count, false) AS valid "
    f"FROM ({CURRENT_SERIES})"
)


def series_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Exported repo days whose values changed between exports, with the first and last values."""
    return series.corrections(daily_series(spark, folder))


SERIES_CORRECTIONS_SQL = (
    f"WITH f AS (SELECT repo, date, count AS first_count, uniques AS first_uniques FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY repo, date ORDER BY {_OLDEST}) AS rn FROM {_DATED_SERIES}) WHERE rn = 1), "
    f"l AS (SELECT repo, date, count AS last_count, uniques AS last_uniques, exported_at AS last_exported_at "
    f"FROM ({CURRENT_SERIES})), "
    f"v AS (SELECT repo, date, count(*) AS versions FROM (SELECT DISTINCT repo, date, count, uniques FROM {_DATED_SERIES}) "
    f"GROUP BY repo, date) "
    "SELECT v.repo, v.date, v.versions, f.first_count, f.first_uniques, l.last_count, l.last_uniques, l.last_exported_at "
    "FROM v JOIN f ON v.repo = f.repo AND v.date = f.date JOIN l ON v.repo = l.repo AND v.date = l.date "
    "WHERE v.versions >= 2"
)


def trailing_total(spark: SparkSession, folder: str) -> DataFrame:
    """Views of each repo over the 15 calendar days ending on each exported day."""
    sums = windows.trailing_sums(series.current_values(daily_series(spark, folder)))
    return sums.select("repo", "date", "days", "total")


_TRAILING = "WINDOW w AS (PARTITION BY repo ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND CURRENT ROW)"

TRAILING_TOTAL_SQL = (
    "SELECT repo, date, count(*) OVER w AS days, coalesce(sum(count) OVER w, 0) AS total "
    f"FROM ({CURRENT_SERIES}) {_TRAILING}"
)


def trailing_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen-day unique-visitor header estimate of each repo on each exported day."""
    sums = windows.trailing_sums(series.current_values(daily_series(spark, folder)))
    return sums.select("repo", "date", "uniques_sum", windows.one_fifth(sums["uniques_sum"]).alias("uniques"))


TRAILING_UNIQUES_SQL = (
    "SELECT repo, date, uniques_sum, CAST(floor(uniques_sum / 5) AS BIGINT) AS uniques FROM ("
    "SELECT repo, date, coalesce(sum(uniques) OVER w, 0) AS uniques_sum "
    f"FROM ({CURRENT_SERIES}) {_TRAILING})"
)
