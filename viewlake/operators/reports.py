"""Reports on curated daily tables and on past publish runs.

Each starts from a table of one row per repo and day (or per run and rule), so the
windows here never see the raw feed and a busy repo adds one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPIKE_DAYS = 14
SPIKE_MIN_DAYS = 7
SPIKE_FACTOR = 2


def traffic_spikes(daily: DataFrame, days: int = SPIKE_DAYS, min_days: int = SPIKE_MIN_DAYS, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Days with more than ``factor`` times the repo's average count over the ``days`` calendar days before.

    Missing days are not filled in; a day needs at least ``min_days`` earlier ones to be
    judged. Rows without repo, date or count are left out.
    """
    before = Window.partitionBy("repo").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    known = daily.where("repo is not null and date is not null and count is not null")
    compared = known.select("repo", "date", "count", F.count("*").over(before).alias("days"), F.sum("count").over(before).alias("total"))
    spikes = compared.where((F.col("days") >= min_days) & (F.col("count") * F.col("days") > factor * F.col("total")))
    return spikes.select("repo", "date", "count", "days", (F.col("total") / F.col("days")).alias("baseline"))


def monthly_traffic(daily: DataFrame) -> DataFrame:
    """Views per month of each repo, each owner and all repos, beside those of the calendar month before.

    ``level`` is 'repo', 'owner' or 'all'. The owner is what stands before the first '/';
    repos without one share the null owner. Rows without repo or date are left out.
    """
    repo = F.col("repo")
    owner = F.when(repo.contains("/"), F.substring_index(repo, "/", 1))
    dated = daily.where("repo is not null and date is not null")
    per_repo = dated.groupBy("repo", F.trunc("date", "month").alias("start")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("views")).withColumn("owner", owner)
    levels = per_repo.groupingSets([["start", "owner", "repo"], ["start", "owner"], ["start"]], "start", "owner", "repo").agg(
        F.when(F.grouping("repo") == 0, "repo").when(F.grouping("owner") == 0, "owner").otherwise("all").alias("level"),
        F.count("*").alias("repos"),
        F.sum("views").alias("views"),
    )
    months = Window.partitionBy("level", "owner", "repo").orderBy("start")
    follows = F.lag("start").over(months) == F.add_months("start", -1)
    return levels.select(
        "level", F.date_format("start", "yyyy-MM").alias("month"), "owner", "repo", "repos", "views", F.when(follows, F.lag("views").over(months)).alias("previous_views")
    )


def forecast_views(daily: DataFrame, start: dt.date, days: int = 14, history_days: int = 182) -> DataFrame:
    """Expected views of each repo on ``days`` days from ``start`` on, from its daily table before ``start``.

    Views vary by factors rather than by amounts, so counts are averaged as logarithms: those of the same
    weekday, with the repo's overall average counted as one more such day. That steadies the forecast of repos
    with a short history. Only the last ``history_days`` before the repo's latest day count. Rows without
    repo, date or count are left out, and negative counts are taken as 0.
    """
    latest = F.max("date").over(Window.partitionBy("repo"))
    known = daily.where("repo is not null and count is not null").where(F.col("date") < F.lit(start)).withColumn("latest", latest)
    logs = known.where(F.datediff("latest", "date") < history_days).select("repo", F.weekday("date").alias("weekday"), F.log1p(F.greatest("count", F.lit(0))).alias("views"))
    weekdays = logs.groupBy("repo", "weekday").agg(F.sum("views").alias("views"), F.count("*").alias("n"))
    repos = weekdays.groupBy("repo").agg(
        (F.sum("views") / F.sum("n")).alias("average"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("views", "n")))).alias("of_weekday"),
    )
    dates = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    same = F.try_element_at("of_weekday", F.weekday("date"))
    expected = (F.coalesce(same["views"], F.lit(0.0)) + F.col("average")) / (F.coalesce(same["n"], F.lit(0)) + 1)
    return repos.select("repo", "average", "of_weekday", dates.alias("date")).select("repo", "date", F.expm1(expected).alias("forecast"))


def daily_changes(published: DataFrame, new: DataFrame) -> DataFrame:
    """The repo days that ``new`` would add to the published daily table, lose from it, or change.

    Both tables hold one row per repo and day. They are brought together by one aggregation
    instead of a join, so null repos and days match and nothing is sorted.
    """

    def side(daily: DataFrame, name: str) -> DataFrame:
        return daily.select(
            "repo",
            "date",
            *(F.lit(s == name).alias(f"in_{s}") for s in ("old", "new")),
            *((F.col(c) if s == name else F.lit(None).cast("bigint")).alias(f"{s}_{c}") for c in ("count", "uniques") for s in ("old", "new")),
        )

    values = ["old_count", "new_count", "old_uniques", "new_uniques"]
    both = side(published, "old").union(side(new, "new")).groupBy("repo", "date").agg(*(F.max(c).alias(c) for c in ("in_old", "in_new", *values)))
    same = F.col("in_old") & F.col("in_new") & F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_uniques").eqNullSafe(F.col("new_uniques"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "lost").otherwise("changed")
    return both.where(~same).select("repo", "date", change.alias("change"), *values)


def gate_history(reports: DataFrame) -> DataFrame:
    """For each publish run, the rules that failed in it, since when, and in how many runs so far.

    A rule fails in a run unless all its rows there have passed; an unknown outcome counts as
    a failure. Only a run that the rule passes ends a series of failures.
    """
    runs = reports.groupBy("run_id").agg(F.min("run_at").alias("run_at"))
    verdicts = reports.groupBy("run_id", "rule_id").agg(F.min(F.coalesce("passed", F.lit(False))).alias("passed")).join(runs, "run_id")
    in_order = Window.partitionBy("rule_id").orderBy("run_at", "run_id")
    series = verdicts.withColumn("series", F.count_if("passed").over(in_order)).where("not passed")
    in_series = Window.partitionBy("rule_id", "series").orderBy("run_at", "run_id")
    return series.select(
        "run_id", "run_at", "rule_id", F.first("run_at").over(in_series).alias("failing_since"), F.row_number().over(in_series).cast("bigint").alias("failed_runs")
    )
