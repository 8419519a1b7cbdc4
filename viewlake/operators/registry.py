"""The repo registry: start dates, key parts, requested ranges and calendar spines.

The registry is small next to the traffic tables (one row per repo), but a spine
multiplies it by the days of a range, so spines are generated inside the
executors with ``sequence`` + ``explode`` rather than built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions.dates import strict_date

# The sample range the generator and the spine use unless told otherwise.
DEFAULT_SINCE = dt.date(2024, 6, 1)
DEFAULT_UNTIL = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.date(2024, 6, 30)
# Bounds of the synthetic daily figures: views 0..1000, unique visitors below views.
MAX_SYNTHETIC_COUNT = 1000
VERSIONS = ("provisional", "settled")


def parse_start_dates(registry: DataFrame) -> DataFrame:
    """repo, start_text (as stored), start_date (null unless a whole valid yyyy-M-d date), valid."""
    start = strict_date(F.col("start_date"))
    return registry.select(
        "repo",
        F.col("start_date").alias("start_text"),
        start.alias("start_date"),
        start.isNotNull().alias("valid"),
    )


def started(registry: DataFrame) -> DataFrame:
    """Registry rows with a valid start date: repo, start."""
    return registry.select("repo", strict_date(F.col("start_date")).alias("start")).where(F.col("start").isNotNull())


def _bounds(since: dt.date, until: dt.date, as_of: dt.date) -> tuple[Column, Column]:
    lo = F.greatest(F.col("start"), F.lit(since))
    hi = F.least(F.lit(until), F.lit(as_of))
    return lo, hi


def _days_between(lo: Column, hi: Column) -> Column:
    """Every day of ``lo..hi``; empty when the range is reversed."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def calendar_spine(
    registry: DataFrame,
    since: dt.date = DEFAULT_SINCE,
    until: dt.date = DEFAULT_UNTIL,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per started repo and day of its clamped range."""
    lo, hi = _bounds(since, until, as_of)
    return started(registry).select("repo", F.explode(_days_between(lo, hi)).alias("day"))


def synthetic_value(*parts: Column, bound: Column) -> Column:
    """A repeatable integer in ``0..bound-1`` from a 64-bit hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), bound).cast("bigint")
