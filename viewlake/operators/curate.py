"""The daily transform: overlapping snapshots collapse to one row per repo and day.

A snapshot holds a repo's recent daily history, so one (repo, day) is reported by
up to fifteen snapshots, with revisions up or down. The curated value keeps the
largest reported ``count`` and, independently, the largest ``uniques``: it is a
maximum per column, not the latest snapshot's pair.

Plan shape: scan (repo, stats.views) -> generate(inline) -> partial max ->
one exchange on (repo, date) -> final max. The partial aggregate absorbs the
fifteen-fold overlap and any hot repo before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.dates import day_of
from viewlake.functions.keys import normalized_key


def observations(snapshots: DataFrame) -> DataFrame:
    """One row per element of ``stats.views``: repo, element day text, count, uniques.

    A null or empty array gives no row; a null element gives a row of nulls.
    Capture time, header totals and path are not carried.
    """
    return snapshots.select(F.col("repo"), F.inline(F.col("stats.views")))


def dated_observations(snapshots: DataFrame) -> DataFrame:
    """Observations with their day parsed: repo, date, count, uniques."""
    return observations(snapshots).select(
        "repo", day_of("timestamp").alias("date"), "count", "uniques"
    )


def max_per_day(obs: DataFrame, keys: tuple[str, ...] = ("repo", "date")) -> DataFrame:
    """Independent maxima of ``count`` and ``uniques`` per key; nulls are skipped."""
    return obs.groupBy(*keys).agg(
        F.max("count").alias("count"), F.max("uniques").alias("uniques")
    )


def daily_metrics(snapshots: DataFrame) -> DataFrame:
    """Curated daily metrics: ``repo, date, count, uniques``, unique on (repo, date).

    A null repo and a null (unreadable) day each form their own group.
    """
    return max_per_day(dated_observations(snapshots))


def for_repo(df: DataFrame, repo: str | None) -> DataFrame:
    """Rows whose repo equals ``repo`` exactly; a null key matches nothing."""
    if repo is None:
        return df.where(F.lit(False))
    return df.where(F.col("repo") == F.lit(repo))


def registered_keys(texts: DataFrame, registry: DataFrame) -> DataFrame:
    """For each distinct repo text of ``texts``, the registry key it means: ``text, key, reason``.

    That is the equal key, or else the only key equal to it but for letter case and surrounding white space.
    Without one, ``key`` is null and ``reason`` is 'missing' (a null text), 'unknown' or 'ambiguous'.
    """
    distinct = texts.select(F.col("repo").alias("text")).distinct()
    exact = registry.select(F.col("repo").alias("exact")).distinct()
    alike = exact.groupBy(normalized_key("exact").alias("normalized")).agg(F.count("*").alias("n"), F.min("exact").alias("only"))
    matched = distinct.join(exact, F.col("text") == F.col("exact"), "left").join(alike, normalized_key("text") == F.col("normalized"), "left")
    key = F.coalesce("exact", F.when(F.col("n") == 1, F.col("only")))
    reason = F.when(F.col("text").isNull(), "missing").when(F.col("n") > 1, "ambiguous").otherwise("unknown")
    return matched.select("text", key.alias("key"), F.when(key.isNull(), reason).alias("reason"))


def registered_daily_metrics(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily metrics under the keys that :func:`registered_keys` found; texts without one are left out.

    The feed is first brought to one row per repo text and day, so only those rows are matched.
    """
    known = keys.where("key is not null")
    daily = daily_metrics(snapshots).join(known, F.col("repo") == F.col("text"))
    return max_per_day(daily.select(F.col("key").alias("repo"), "date", "count", "uniques"))


def unregistered_snapshots(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole snapshots whose repo text means no registry key, with the reason."""
    lost = keys.where("key is null").select("text", "reason")
    return snapshots.join(lost, F.col("repo").eqNullSafe(F.col("text"))).drop("text")


def snapshot_headers(snapshots: DataFrame) -> DataFrame:
    """Repo, capture text and header totals of every snapshot, unparsed."""
    return snapshots.select(
        "repo",
        "timestamp",
        F.col("stats.count").alias("count"),
        F.col("stats.uniques").alias("uniques"),
    )


def merge_max(base: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two daily tables by keeping the larger value per (repo, date), null-safe.

    Returns the merged table plus ``updated``: true where the new side inserted
    the key or raised ``count`` or ``uniques``.
    """
    columns = ("repo", "date", "count", "uniques")
    both = base.select(*columns, F.lit(False).alias("new")).unionByName(new.select(*columns, F.lit(True).alias("new")))
    old = ~F.col("new")
    merged = both.groupBy("repo", "date").agg(
        F.max("count").alias("count"),
        F.max("uniques").alias("uniques"),
        F.max(F.when(old, F.col("count"))).alias("old_count"),
        F.max(F.when(old, F.col("uniques"))).alias("old_uniques"),
        F.max(old).alias("known"),
    )
    same = F.col("known") & F.col("count").eqNullSafe(F.col("old_count")) & F.col("uniques").eqNullSafe(F.col("old_uniques"))
    return merged.select(*columns, (~same).alias("updated"))


def combine_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Daily rows (repo, date, count, uniques) of several named sources merged per (repo, date).

    count and uniques are independent maxima; source names the one source of
    a key, or 'several'. Each source has a bit of its own, so a plain hash
    aggregate combines the rows map-side and the one shuffle carries at most
    one row per key and task.
    """
    tagged = [df.withColumn("sources", F.lit(1 << i)) for i, df in enumerate(sources.values())]
    agg = reduce(DataFrame.unionByName, tagged).groupBy("repo", "date").agg(
        F.max("count").alias("count"),
        F.max("uniques").alias("uniques"),
        F.bit_or("sources").alias("sources"),
    )
    only = [F.when(F.col("sources") == 1 << i, F.lit(name)) for i, name in enumerate(sources)]
    return agg.select("repo", "date", "count", "uniques", F.coalesce(*only, F.lit("several")).alias("source"))
