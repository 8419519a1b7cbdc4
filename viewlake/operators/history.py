"""How the curated daily table came to be: its state at past moments, and what that says about rules and raw data.

Most captures repeat what earlier ones said about a day. So all of these start from the different
pairs of values that were reported of each repo day, each with one capture: a map-side aggregate that leaves
a few rows per repo day, however often it was captured.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from viewlake.functions.dates import capture_day, capture_time, day_of
from viewlake.operators.curate import max_per_day
from viewlake.session import scratch_dir

RECORD = ("timestamp", "utcisonow", "repo", "path", "stats")
# Stands for an unreadable day among the numbers of days; the year 9999 ends before it.
NO_DAY = 10_000_000


def _reports(snapshots: DataFrame, mark: Column) -> GroupedData:
    """The different pairs of values reported of each repo day, to be aggregated over the ``mark`` of their snapshots."""
    seen = snapshots.select(mark.alias("mark"), "repo", F.inline("stats.views"))
    return seen.select("mark", "repo", day_of("timestamp").alias("date"), "count", "uniques").groupBy("repo", "date", "count", "uniques")


def _captured_maxima(snapshots: DataFrame, captured: Column) -> DataFrame:
    """``repo, date, captured, count, uniques``: the largest values that captures of one time were the first to report of one day.

    A pair of values counts when it was first captured (null, if ever without a time, is earliest). Its repeats change no maximum up to a time.
    The pairs are then dealt out by repo day, which serves these maxima and whatever a caller compares within a repo day.
    """
    first = F.when(F.bool_and(F.col("mark").isNotNull()), F.min("mark"))
    pairs = _reports(snapshots, captured).agg(first.alias("captured")).repartition("repo", "date")
    return max_per_day(pairs, ("repo", "date", "captured"))


def daily_history(snapshots: DataFrame) -> DataFrame:
    """Every version of each curated repo day, with the time it was valid.

    A version holds from the capture that brought it (``valid_from``, null for snapshots without a
    readable capture time, which count as the oldest) until the next one (``valid_to``, null for the current
    one). Captures that change neither value make no version, so a replayed feed gives the same history.
    """
    by_time = Window.partitionBy("repo", "date").orderBy(F.asc_nulls_first("captured"))
    largest = [F.max(c).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("count", "uniques")]
    states = _captured_maxima(snapshots, capture_time()).select("repo", "date", "captured", F.row_number().over(by_time).alias("n"), *largest)
    same = F.lag("count").over(by_time).eqNullSafe(F.col("count")) & F.lag("uniques").over(by_time).eqNullSafe(F.col("uniques"))
    versions = states.withColumn("same", same).where((F.col("n") == 1) | ~F.col("same"))
    return versions.select("repo", "date", "count", "uniques", F.col("captured").alias("valid_from"), F.lead("captured").over(by_time).alias("valid_to"))


def daily_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The curated daily table as it was at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(valid).select("repo", "date", "count", "uniques")


def proposed_rules(snapshots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per repo, the strictest gate thresholds that its daily table would have passed at the end of each day of a range.

    A day counts (``states``) once the table has a count of the repo. The table only grows: rows are added and
    values rise. So the fewest rows and the lowest peak are those of the first such day, and the
    smallest value of each repo day is the first that the range sees.
    """
    seen_on = F.greatest(F.coalesce(capture_day(), F.lit(first)), F.lit(first))
    rows = _captured_maxima(snapshots.where("repo is not null"), seen_on).where(F.col("captured") <= F.lit(last))
    valued = F.when(F.col("count").isNotNull(), F.struct("captured", "count"))
    # Values seen on one day are one value here, the largest, so the earliest is the smallest of the range.
    days = rows.groupBy("repo", "date").agg(F.min("captured").alias("added"), F.min(valued).alias("first"))
    start = F.min("first.captured").over(Window.partitionBy("repo"))
    states = days.withColumn("start", start).where("start is not null")
    return states.groupBy("repo", "start").agg(
        F.count_if(F.col("added") <= F.col("start")).alias("min_rows"),
        (F.min("first.count") - 1).alias("count_floor"),
        (F.max(F.when(F.col("first.captured") == F.col("start"), F.col("first.count"))) - 1).alias("count_peak"),
    ).select("repo", (F.datediff(F.lit(last), "start") + 1).cast("bigint").alias("states"), "min_rows", "count_floor", "count_peak")


def thin_snapshots(snapshots: DataFrame) -> DataFrame:
    """A few of the snapshots that curate to the same daily table, none of which can be spared.

    First each repo day names one snapshot with its largest count and one with its largest uniques. If several
    have it, their order decides, which is that of a hash: neighbouring days, most of whose snapshots are the same, then
    mostly name the same one. The few named are staged with a number each, and those are dropped whose values others hold as well.
    """
    ordered = snapshots.select(F.xxhash64(*RECORD).alias("order"), *RECORD)
    reports = _reports(ordered, F.col("order")).agg(F.max("mark").alias("order"))
    named = reports.groupBy("repo", "date").agg(*(F.max(F.struct(c, "order")).alias(c) for c in ("count", "uniques")))
    chosen = named.select(F.explode(F.array("count.order", "uniques.order")).alias("order")).distinct()
    numbered = ordered.join(chosen, "order", "left_semi").select(F.monotonically_increasing_id().alias("id"), *RECORD)
    staged_uri = scratch_dir(snapshots.sparkSession, "thinning")
    numbered.write.mode("errorifexists").parquet(staged_uri)
    few = snapshots.sparkSession.read.schema(numbered.schema).parquet(staged_uri)

    # What each of the few is needed for: a value of a repo day that the table keeps, or a day without any value.
    # They are dealt out by repo before their days are unnested: each is shuffled once, and all that follows stays within its repo.
    views = few.select("id", "repo", "stats.views").repartition("repo")
    held = views.select("id", "repo", F.inline("views")).select("id", "repo", day_of("timestamp").alias("date"), "count", "uniques")
    of_day = Window.partitionBy("repo", "date")
    both = held.select("*", *(F.max(c).over(of_day).alias(f"most_{c}") for c in ("count", "uniques")))
    uses = {
        "for_count": F.col("count") == F.col("most_count"),
        "for_uniques": F.col("uniques") == F.col("most_uniques"),
        "for_day": F.coalesce("most_count", "most_uniques").isNull(),
    }
    day = F.coalesce(F.unix_date("date"), F.lit(NO_DAY)).alias("day")
    needs = both.select("repo", "id", day, *(F.coalesce(use, F.lit(False)).alias(name) for name, use in uses.items())).where(" or ".join(uses))
    return few.join(needs.groupBy("repo").applyInPandas(_indispensable, "id long"), "id", "left_semi").select(*RECORD)


def _indispensable(needs: pd.DataFrame) -> pd.DataFrame:
    """Drops one repo's snapshots in turn whose every use another one left serves too.

    A row says which uses a snapshot has on a day; a snapshot may list a day more than once.
    """
    rows, kinds = np.nonzero(needs[["for_count", "for_uniques", "for_day"]].to_numpy())
    records, record = np.unique(needs["id"].to_numpy()[rows], return_inverse=True)
    servers, use = np.unique(needs["day"].to_numpy()[rows] * 3 + kinds, return_inverse=True)
    record, use = np.divmod(np.unique(record * len(servers) + use), len(servers))
    servers = np.bincount(use)
    kept = []
    for i, served in enumerate(np.split(use, np.cumsum(np.bincount(record))[:-1])):
        if (servers[served] > 1).all():
            servers[served] -= 1
        else:
            kept.append(records[i])
    return pd.DataFrame({"id": kept}, dtype="int64")
