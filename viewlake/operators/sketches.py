"""Approximate distinct counts and quantiles.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
summaries; both are merged map-side, so each task ships a small fixed-size
sketch instead of its distinct values, however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.curate import dated_observations

# Relative standard deviation of the distinct-count sketches: 1%, so estimates
# stay well inside a 5% error.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def known_pairs(snapshots: DataFrame) -> DataFrame:
    """(repo, date) of every element with a non-null repo and a readable day."""
    return dated_observations(snapshots).where(F.col("repo").isNotNull() & F.col("date").isNotNull())


def repo_day_count(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct (repo, day) pairs and distinct repos."""
    pairs = known_pairs(snapshots)
    return pairs.agg(
        F.approx_count_distinct(F.struct("repo", "date"), rsd).cast("bigint").alias("repo_days"),
        F.approx_count_distinct("repo", rsd).cast("bigint").alias("repos"),
    )


def distinct_repos_per_day(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: estimated number of distinct repos with an element of that day."""
    return known_pairs(snapshots).groupBy("date").agg(F.approx_count_distinct("repo", rsd).cast("bigint").alias("repos"))


def count_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null repo with a count: exact n and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    agg = (
        daily.where(F.col("repo").isNotNull() & F.col("count").isNotNull())
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select("repo", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
