"""Diagnostics of the raw snapshot feed: repeats, headers, revisions, lags and gaps.

Most of these are one aggregation with partial aggregation before the shuffle.
Per-row array facts (lengths, sums, null elements) are computed with
higher-order functions on the array itself, so no explode is needed for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.dates import capture_day, capture_time, day_of, iso_local_time, seconds_local_time
from viewlake.functions.keys import name_of, normalized_key, owner_of
from viewlake.operators.curate import daily_metrics

RECORD_FIELDS = ("timestamp", "utcisonow", "repo", "path", "stats")
CANONICAL_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}T00:00:00Z\z"
ZONE_OFFSET_PATTERN = r"[+-]\d{2}:?\d{2}\z"


def elements(snapshots: DataFrame, *carry: str | Column) -> DataFrame:
    """One row per array element as ``e`` (null elements kept), with carried snapshot columns."""
    return snapshots.select(*carry, F.explode(F.col("stats.views")).alias("e"))


def views_length(snapshots_col: str = "stats.views") -> Column:
    """Length of the views array; null when the array (or stats) is null."""
    return F.array_size(F.col(snapshots_col)).cast("bigint")


def _sum_field(arr: Column, field: str) -> Column:
    """Sum of a bigint field over non-null elements; 0 for null or empty arrays."""
    total = F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e[field], F.lit(0).cast("bigint")))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def one_fifth(total: Column) -> Column:
    """``floor(0.2 x total)`` computed without binary rounding drift."""
    return F.floor(total / F.lit(5.0)).cast("bigint")


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Records occurring at least twice with identical content (null-safe, arrays in order)."""
    return (
        snapshots.groupBy(*RECORD_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("repo", "timestamp", "utcisonow", "copies")
    )


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One copy of each distinct record, all fields unchanged."""
    return snapshots.select(*RECORD_FIELDS).dropDuplicates()


def latest_snapshot_per_repo(snapshots: DataFrame) -> DataFrame:
    """Each repo's most recently captured snapshot: time, header count and history length.

    Ties on capture time go to the longer history, then the larger header count.
    A max over a struct is a plain aggregate, so a hot repo is reduced map-side.
    """
    s = snapshots.select(
        "repo",
        capture_time().alias("ct"),
        F.coalesce(views_length(), F.lit(0).cast("bigint")).alias("days"),
        F.col("stats.count").alias("stats_count"),
    ).where(F.col("repo").isNotNull() & F.col("ct").isNotNull())
    best = s.groupBy("repo").agg(F.max(F.struct("ct", "days", "stats_count")).alias("b"))
    return best.select("repo", F.col("b.ct").alias("capture_time"), F.col("b.stats_count").alias("stats_count"), F.col("b.days").alias("days"))


def bad_observation_dates(snapshots: DataFrame) -> DataFrame:
    """Per repo: elements whose day text is invalid, non-canonical, or carries a zone offset."""
    e = elements(snapshots, "repo").where(F.col("e").isNotNull())
    text = F.col("e.timestamp")
    day = day_of(text)
    valid = day.isNotNull()
    trimmed = F.trim(text)
    offset = valid & trimmed.rlike(ZONE_OFFSET_PATTERN) & ~trimmed.endswith("+00:00")
    return e.groupBy("repo").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & ~F.coalesce(text.rlike(CANONICAL_DAY_PATTERN), F.lit(False))).alias("non_canonical"),
        F.count_if(offset).alias("offset"),
    )


def raw_quality_summary(snapshots: DataFrame) -> DataFrame:
    """One-row report on the raw feed, in one scan and one shuffle.

    Rows are first grouped on the whole record (which also counts repeats);
    per-record facts come from higher-order functions over the array.
    """
    views = F.col("stats.views")
    n_elements = F.coalesce(F.array_size(views), F.lit(0))
    def n_where(pred) -> Column:
        return F.coalesce(F.array_size(F.filter(views, pred)), F.lit(0))
    per_record = snapshots.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies")).select(
        "copies",
        F.col("repo").isNull().cast("long").alias("null_repo"),
        F.col("stats").isNull().cast("long").alias("null_stats"),
        (F.col("stats").isNotNull() & views.isNull()).cast("long").alias("null_views"),
        (F.array_size(views) == 0).cast("long").alias("empty_views"),
        n_elements.cast("long").alias("elements"),
        n_where(lambda e: e.isNull()).cast("long").alias("null_elements"),
        n_where(lambda e: e.isNotNull() & day_of(e["timestamp"]).isNull()).cast("long").alias("null_days"),
        n_where(lambda e: e["count"] < 0).cast("long").alias("negative_counts"),
        n_where(lambda e: e["uniques"] > e["count"]).cast("long").alias("uniques_over_count"),
    )
    c = F.col("copies")
    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(name), F.lit(0)) * c), F.lit(0)).cast("bigint").alias(name)
    return per_record.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum(c), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"),
        total("null_repo"), total("null_stats"), total("null_views"), total("empty_views"),
        total("elements"), total("null_elements"), total("null_days"),
        total("negative_counts"), total("uniques_over_count"),
    )


def snapshot_window_shape(snapshots: DataFrame) -> DataFrame:
    """How many snapshots carry each history length, and whether the length is normal."""
    s = snapshots.select(views_length().alias("days"), "repo")
    return s.groupBy("days").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("repo").alias("repos"),
    ).select("days", "snapshots", "repos", F.coalesce(F.col("days").between(1, 15), F.lit(False)).alias("normal"))


def header_consistency(snapshots: DataFrame) -> DataFrame:
    """Per repo: snapshots whose header totals disagree with their per-day history."""
    views = F.col("stats.views")
    s = snapshots.where(F.col("stats").isNotNull()).select(
        "repo",
        F.col("stats.count").alias("hc"),
        F.col("stats.uniques").alias("hu"),
        _sum_field(views, "count").alias("sum_count"),
        one_fifth(_sum_field(views, "uniques")).alias("expected_uniques"),
    )
    return s.groupBy("repo").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("hc").isNull() | (F.col("hc") != F.col("sum_count"))).alias("count_mismatch"),
        F.count_if(F.col("hu").isNull() | (F.col("hu") != F.col("expected_uniques"))).alias("uniques_mismatch"),
    )


def revision_summary(snapshots: DataFrame) -> DataFrame:
    """Per repo and day: how many observations and distinct reported view counts."""
    e = elements(snapshots.where(F.col("repo").isNotNull()), "repo").where(F.col("e").isNotNull())
    e = e.select("repo", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count")).where(F.col("date").isNotNull())
    return e.groupBy("repo", "date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("count").alias("versions"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    ).withColumn("revised", F.col("versions") > 1)


def _timed_elements(snapshots: DataFrame, by_month: bool = False) -> DataFrame:
    """Elements of snapshots with a repo and a capture time: repo, ct, date, count, uniques.

    With ``by_month`` they come from :func:`_numbered_captures`: repo, ct, month, nth, date, count.
    """
    s = snapshots.select("repo", capture_time().alias("ct"), "stats").where(F.col("repo").isNotNull() & F.col("ct").isNotNull())
    if by_month:
        carried = ("repo", "ct", "month", "nth")
        timed = elements(_numbered_captures(s), *carried).select(*carried, "e.date", "e.count")
    else:
        timed = elements(s, "repo", "ct").select(
            "repo", "ct", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count"), F.col("e.uniques").alias("uniques")
        )
    return timed.where(F.col("date").isNotNull())


def _numbered_captures(timed: DataFrame) -> DataFrame:
    """Snapshots brought together by repo and ``month`` of capture, whose different capture times are numbered from 1 (``nth``).

    Each snapshot is shuffled once, whole, and not once per day that it reports. Only days and counts go along, in two
    arrays side by side, which take less room than an array of structs.
    """
    month = F.trunc("ct", "month").alias("month")
    slim = timed.select("repo", "ct", month, F.transform("stats.views.timestamp", day_of).alias("date"), F.col("stats.views.count").alias("count"))
    numbered = slim.withColumn("nth", F.dense_rank().over(Window.partitionBy("repo", "month").orderBy("ct")))
    return numbered.select("repo", "ct", "month", "nth", F.struct(F.arrays_zip("date", "count").alias("views")).alias("stats"))


def latest_wins_divergence(snapshots: DataFrame) -> DataFrame:
    """Repo days where the latest snapshot's values differ from the curated maxima.

    ``max(struct(ct, count))`` picks the largest count among the latest
    snapshots of the day (nulls lowest), so one aggregation does it all.
    """
    e = _timed_elements(snapshots)
    g = e.groupBy("repo", "date").agg(
        F.max("count").alias("max_count"),
        F.max("uniques").alias("max_uniques"),
        F.max(F.struct("ct", "count")).alias("lc"),
        F.max(F.struct("ct", "uniques")).alias("lu"),
    )
    out = g.select(
        "repo", "date", "max_count",
        F.col("lc.count").alias("latest_count"),
        "max_uniques",
        F.col("lu.uniques").alias("latest_uniques"),
    )
    differs = ~F.col("max_count").eqNullSafe(F.col("latest_count")) | ~F.col("max_uniques").eqNullSafe(F.col("latest_uniques"))
    return out.where(differs).select("repo", "date", "max_count", "latest_count", "max_uniques", "latest_uniques")


def unreported_pairs(snapshots: DataFrame) -> DataFrame:
    """Curated repo days whose (count, uniques) pair no single observation reported.

    The lexicographic maximum pair has the maximum count and, among those, the
    largest uniques; the curated pair was reported exactly when that uniques
    equals the curated maximum.
    """
    e = elements(snapshots, "repo").select(
        "repo", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count"), F.col("e.uniques").alias("uniques")
    )
    g = e.groupBy("repo", "date").agg(
        F.max("count").alias("count"),
        F.max("uniques").alias("uniques"),
        F.max(F.when(F.col("count").isNotNull(), F.struct("count", "uniques"))).alias("top"),
        F.count(F.lit(1)).alias("observations"),
    )
    keep = F.col("repo").isNotNull() & F.col("date").isNotNull() & F.col("count").isNotNull() & F.col("uniques").isNotNull()
    reported = F.coalesce(F.col("top.uniques") == F.col("uniques"), F.lit(False))
    return g.where(keep & ~reported).select("repo", "date", "count", "uniques", "observations")


def uniques_over_count(snapshots: DataFrame) -> DataFrame:
    """Curated repo days with more unique visitors than views, and whether one observation said so."""
    e = elements(snapshots, "repo").select(
        "repo", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count"), F.col("e.uniques").alias("uniques")
    )
    g = e.groupBy("repo", "date").agg(
        F.max("count").alias("count"),
        F.max("uniques").alias("uniques"),
        F.coalesce(F.bool_or(F.col("uniques") > F.col("count")), F.lit(False)).alias("reported"),
    )
    return g.where(F.col("uniques") > F.col("count")).select("repo", "date", "count", "uniques", "reported")


def future_observations(snapshots: DataFrame) -> DataFrame:
    """Repo days reported by snapshots captured before them, and whether those reports decide the value."""
    s = snapshots.select("repo", capture_day().alias("cd"), "stats")
    e = elements(s, "repo", "cd").select(
        "repo", "cd", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count")
    )
    future = F.col("cd").isNotNull() & F.col("repo").isNotNull() & F.col("date").isNotNull() & (F.col("date") > F.col("cd"))
    g = e.groupBy("repo", "date").agg(
        F.count_if(future).alias("future_elements"),
        F.max(F.when(future, F.col("count"))).alias("future_max"),
        F.max("count").alias("curated_count"),
    )
    return g.where((F.col("future_elements") > 0)).select(
        "repo", "date", "future_elements", "future_max", "curated_count",
        (F.col("future_max") == F.col("curated_count")).alias("decides"),
    )


def select_version(snapshots: DataFrame) -> DataFrame:
    """Per repo and day: the provisional value of the capture day against later settled values."""
    s = snapshots.select("repo", capture_day().alias("cd"), "stats").where(F.col("repo").isNotNull() & F.col("cd").isNotNull())
    e = elements(s, "repo", "cd").select(
        "repo", "cd", day_of("e.timestamp").alias("date"), F.col("e.count").alias("count"), F.col("e.uniques").alias("uniques")
    ).where(F.col("date").isNotNull() & (F.col("date") <= F.col("cd")))
    prov = F.col("date") == F.col("cd")
    g = e.groupBy("repo", "date").agg(
        F.max(F.when(prov, F.col("count"))).alias("provisional_count"),
        F.max(F.when(prov, F.col("uniques"))).alias("provisional_uniques"),
        F.max(F.when(~prov, F.col("count"))).alias("settled_count"),
        F.max(F.when(~prov, F.col("uniques"))).alias("settled_uniques"),
    )
    return g.withColumn("settled_higher", F.col("settled_count") > F.col("provisional_count"))


def settle_lag(snapshots: DataFrame) -> DataFrame:
    """Per repo day: when the curated maximum view count was first reported.

    The captures that report a day are kept as the bits of a number per 64 captures of a month, so
    one that comes twice counts once. A capture lies in one month, so the months' numbers of captures add up.
    """
    e = _timed_elements(snapshots, by_month=True)
    values = e.groupBy("repo", "month", "date", "count", F.expr("nth div 64").alias("block")).agg(
        F.min("ct").alias("ct"), F.bit_or(F.expr("shiftleft(1L, nth % 64)")).alias("seen")
    )
    first = F.min(F.when(F.col("count").isNotNull(), F.struct((-F.col("count")).alias("neg"), "ct"))).alias("first")
    blocks = values.groupBy("repo", "month", "date", "block").agg(first, F.bit_count(F.bit_or("seen")).alias("captures"))
    g = blocks.groupBy("repo", "date").agg(F.min("first").alias("first"), F.sum("captures").alias("captures"))
    return g.where(F.col("first").isNotNull()).select(
        "repo", "date",
        (-F.col("first.neg")).alias("max_count"),
        F.col("first.ct").alias("first_reported"),
        F.datediff(F.to_date(F.col("first.ct")), F.col("date")).cast("bigint").alias("lag_days"),
        "captures",
    )


def _reported_ages(snapshots: DataFrame) -> DataFrame:
    """The different values reported of each repo day, with their ages: ``first``, ``last`` and bits (``ages``) per block of 64."""
    s = snapshots.select("repo", capture_day().alias("cd"), "stats").where(F.col("repo").isNotNull() & F.col("cd").isNotNull())
    e = elements(s, "repo", "cd").select(
        "repo",
        day_of("e.timestamp").alias("date"),
        F.datediff(F.col("cd"), day_of("e.timestamp")).alias("age"),
        F.col("e.count").alias("count"),
        F.col("e.uniques").alias("uniques"),
    ).where(F.col("age") >= 0)
    return e.groupBy("repo", "date", "count", "uniques", F.expr("age div 64").alias("block")).agg(
        F.min("age").alias("first"), F.max("age").alias("last"), F.bit_or(F.expr("shiftleft(1L, age % 64)")).alias("ages")
    )


def revision_drift_by_age(snapshots: DataFrame) -> DataFrame:
    """Per repo and age in days: how far the values known at that age still are from the settled values.

    A repo day's age in a snapshot is the capture day minus the day (future
    observations, with a negative age, are left out). The value known at age
    ``a`` is the largest reported at any age up to ``a``; the settled value is
    the largest ever reported, as curation keeps it. For every age the report
    counts the repo days observed then, how many already carried their settled
    count and uniques, and the summed and largest shortfall (settled minus
    known; pairs with a null side count as not settled and add no shortfall).
    The drop of the shortfall with age sizes how long late revisions matter.

    A repo day is reported at many ages, mostly with the same values. So elements
    are reduced to the different values of a repo day before anything is shuffled, with
    the ages at which they were seen as the bits of a number per 64 ages.
    """
    reports = _reported_ages(snapshots)
    by_age = Window.partitionBy("repo", "date").orderBy("first")
    known = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_age.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_block = Window.partitionBy("repo", "date", "block")
    steps = reports.select(
        "repo",
        "first",
        # What is known changes with the next row at the earliest, and every block that has ages has a row for its first one.
        F.least(F.lead("first").over(by_age) - 1, F.max("last").over(of_block)).alias("last"),
        F.bit_or("ages").over(of_block).alias("ages"),
        (F.max("count").over(whole) - F.max("count").over(known)).alias("count_gap"),
        (F.max("uniques").over(whole) - F.max("uniques").over(known)).alias("uniques_gap"),
    ).where(F.col("first") <= F.col("last"))
    seen = F.filter(F.sequence("first", "last"), lambda age: F.getbit("ages", age % 64) == 1)
    drift = steps.select("repo", F.explode(seen).alias("age"), "count_gap", "uniques_gap")
    zero = F.lit(0).cast("bigint")
    return drift.groupBy("repo", "age").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(F.col("count_gap") == 0).cast("bigint").alias("count_settled_days"),
        F.coalesce(F.sum("count_gap"), zero).cast("bigint").alias("count_shortfall"),
        F.max("count_gap").cast("bigint").alias("max_count_shortfall"),
        F.count_if(F.col("uniques_gap") == 0).cast("bigint").alias("uniques_settled_days"),
        F.coalesce(F.sum("uniques_gap"), zero).cast("bigint").alias("uniques_shortfall"),
        F.max("uniques_gap").cast("bigint").alias("max_uniques_shortfall"),
    ).select("repo", F.col("age").cast("bigint").alias("age"), "days", "count_settled_days", "count_shortfall",
             "max_count_shortfall", "uniques_settled_days", "uniques_shortfall", "max_uniques_shortfall")


def observation_lag(snapshots: DataFrame) -> DataFrame:
    """How many observations (and snapshots) lie each number of days before capture.

    Each snapshot's lags are sorted, so that the first of equal ones stands for
    the snapshot and one pass over the feed gives both counts.
    """
    cd = capture_day()
    lags = F.transform(F.col("stats.views"), lambda e: F.datediff(cd, day_of(e["timestamp"])).cast("bigint"))
    s = snapshots.select(F.sort_array(lags).alias("lags"))
    marked = F.transform(
        "lags", lambda lag, i: F.struct(lag.alias("lag"), ((i == 0) | ~lag.eqNullSafe(F.get("lags", i - 1))).alias("first"))
    )
    return s.select(F.inline(marked)).groupBy("lag").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if("first").alias("snapshots")
    )


def day_gaps(days: DataFrame) -> DataFrame:
    """Maximal runs of missing days between each repo's first and last day.

    ``days`` holds distinct (repo, day). A window per repo orders at most one
    row per calendar day, so its groups stay small however hot a repo is.
    """
    w = Window.partitionBy("repo").orderBy("day")
    prev = days.withColumn("prev", F.lag("day").over(w))
    gaps = prev.where(F.datediff("day", "prev") > 1)
    return gaps.select(
        "repo",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("bigint").alias("days"),
    )


def capture_gaps(snapshots: DataFrame) -> DataFrame:
    """Runs of days on which a repo was not captured, between its first and last capture."""
    d = snapshots.select("repo", capture_day().alias("day")).where(F.col("repo").isNotNull() & F.col("day").isNotNull()).distinct()
    return day_gaps(d)


def date_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing days inside each repo's curated date range."""
    d = daily.select("repo", F.col("date").alias("day")).where(F.col("repo").isNotNull() & F.col("day").isNotNull())
    return day_gaps(d)


def entity_storage_paths(snapshots: DataFrame) -> DataFrame:
    """Each repo's object path in the per-repo layout, with hidden and lossy flags."""
    g = snapshots.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.count(F.lit(1)).alias("snapshots"))
    owner, name = owner_of("repo"), name_of("repo")
    path = F.when(owner.isNotNull(), F.concat(F.lit("github/traffic/"), owner, F.lit("/"), name, F.lit("/views.json")))
    hidden = F.coalesce(owner.rlike(r"^[._]") | name.rlike(r"^[._]"), F.lit(False))
    lossy = (F.length("repo") - F.length(F.regexp_replace("repo", "/", ""))) > 1
    return g.select("repo", path.alias("path"), hidden.alias("hidden"), lossy.alias("lossy"), "snapshots")


def format_capture_times(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's capture time and whether its two written forms agree.

    The rendering casts the zone-free timestamp to text, so no session zone
    can shift it.
    """
    ct = iso_local_time("utcisonow")
    rendered = F.substring(ct.cast("string"), 1, 19)
    return snapshots.select(
        "repo",
        ct.alias("capture_time"),
        F.col("timestamp").alias("seconds_text"),
        rendered.alias("rendered"),
        (rendered == F.col("timestamp")).alias("agrees"),
        F.coalesce(F.to_date(ct), F.to_date(seconds_local_time("timestamp"))).alias("capture_day"),
    )


def stale_repos(registry: DataFrame, snapshots: DataFrame, as_of: dt.date = dt.date(2024, 6, 30), max_age: int = 3) -> DataFrame:
    """Registered repos whose capture stopped (or never started) by ``as_of``.

    Snapshots are reduced to one row per repo before the join.
    """
    cd = capture_day()
    per_repo = snapshots.select("repo", cd.alias("cd")).where(F.col("cd").isNotNull()).groupBy("repo").agg(
        F.max(F.when(F.col("cd") <= F.lit(as_of), F.col("cd"))).alias("last_capture"),
        F.count_if(F.col("cd") > F.lit(as_of)).alias("captured_after"),
    )
    j = registry.select("repo").join(per_repo, "repo", "left")
    stale = F.col("last_capture").isNull() | (F.col("last_capture") < F.date_sub(F.lit(as_of), max_age))
    return j.where(stale).select(
        "repo", "last_capture",
        F.datediff(F.lit(as_of), F.col("last_capture")).cast("bigint").alias("days_since"),
        F.coalesce(F.col("captured_after"), F.lit(0)).cast("bigint").alias("captured_after"),
    )


def unregistered_repos(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Repos of the feed with no exact registry entry, and whether a near match exists."""
    counts = snapshots.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.count(F.lit(1)).alias("snapshots"))
    missing = counts.join(registry.select("repo"), "repo", "left_anti")
    near = registry.select(normalized_key("repo").alias("nk")).distinct().withColumn("near_match", F.lit(True))
    j = missing.join(near, normalized_key(missing["repo"]) == near["nk"], "left")
    return j.select("repo", "snapshots", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))


def repo_case_collisions(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys that differ only in letter case or surrounding white space."""
    counts = snapshots.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.count(F.lit(1)).alias("snapshots"))
    reg = registry.select("repo").distinct().withColumn("registered", F.lit(True))
    keys = counts.join(reg, "repo", "full_outer").select(
        "repo",
        F.coalesce(F.col("snapshots"), F.lit(0)).cast("bigint").alias("snapshots"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    ).withColumn("normalized", normalized_key("repo"))
    w = Window.partitionBy("normalized")
    with_n = keys.withColumn("variants", F.count(F.lit(1)).over(w).cast("bigint"))
    return with_n.where(F.col("variants") >= 2).select("repo", "normalized", "variants", "snapshots", "registered")


def before_start_observations(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Observations dated before their repo's registered start date.

    Elements are first reduced to (repo, day, n) so the join with the registry
    sees at most one row per repo and day.
    """
    from viewlake.functions.dates import strict_date

    e = elements(snapshots, "repo").select("repo", day_of("e.timestamp").alias("day")).where(
        F.col("repo").isNotNull() & F.col("day").isNotNull()
    )
    per_day = e.groupBy("repo", "day").agg(F.count(F.lit(1)).alias("n"))
    reg = registry.select("repo", strict_date("start_date").alias("start_date")).where(F.col("start_date").isNotNull())
    j = per_day.join(reg, "repo").where(F.col("day") < F.col("start_date"))
    return j.groupBy("repo", "start_date").agg(
        F.sum("n").cast("bigint").alias("elements"), F.min("day").alias("first_day")
    ).select("repo", "start_date", "elements", "first_day")


def repo_coverage(registry: DataFrame, snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """For every registered repo: curated snapshot days, exported series days, any data."""
    snap_days = daily_metrics(snapshots).where(F.col("date").isNotNull()).groupBy("repo").agg(
        F.count(F.lit(1)).alias("snapshot_days")
    )
    series_days = series.where(F.col("date").isNotNull()).groupBy("repo").agg(
        F.count_distinct("date").alias("series_days")
    )
    j = registry.select("repo").join(snap_days, "repo", "left").join(series_days, "repo", "left")
    sd = F.coalesce(F.col("snapshot_days"), F.lit(0)).cast("bigint")
    se = F.coalesce(F.col("series_days"), F.lit(0)).cast("bigint")
    return j.select("repo", sd.alias("snapshot_days"), se.alias("series_days"), ((sd > 0) | (se > 0)).alias("has_data"))
