"""Past states of the daily table, thinned feeds, compacted landing zones and registered keys."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from viewlake.functions.dates import capture_time
from viewlake.operators import curate, history, landing
from viewlake.plans.history import thin_to
from viewlake.plans.landing import compact_lines
from viewlake.sources.tables import snapshot_lines, traffic_snapshots


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snap(repo, captured, *elements, path="views"):
    return (None, captured and f"{captured}T01:02:03.000004", repo, path, (0, 0, [e and (f"{e[0]}T00:00:00Z", *e[1:]) for e in elements]))


def test_history_gives_the_table_of_any_moment(spark, data_dir):
    snaps = traffic_snapshots(spark, f"{data_dir}/sf0.001")
    versions = history.daily_history(snaps.union(snaps))
    known = snaps.withColumn("captured", capture_time())
    for moment in (dt.datetime(2024, 1, 20), dt.datetime(2024, 4, 2, 12, 30)):
        then = known.where(F.col("captured").isNull() | (F.col("captured") <= F.lit(moment).cast("timestamp_ntz")))
        assert table(history.daily_as_of(versions, moment)) == table(curate.daily_metrics(then))
    current = versions.where("valid_to is null").select("repo", "date", "count", "uniques")
    assert table(current) == table(curate.daily_metrics(snaps))


def test_thinning_the_feed(spark, data_dir, workdir):
    snaps = traffic_snapshots(spark, f"{data_dir}/sf0.001")
    thinned = thin_to(snaps, f"{workdir}/thin")
    assert table(history.thin_snapshots(thinned)) == table(thinned)
    assert 0 < thinned.count() < snaps.count() / 2


def exchanges(df):
    """How the plan of ``df`` deals out its rows, outermost first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_compacted_lines_curate_as_their_source(spark, data_dir, workdir):
    lines = snapshot_lines(spark, f"{data_dir}/sf0.001")
    report = compact_lines(lines, f"{workdir}/lines")
    compacted = spark.read.parquet(f"{workdir}/lines")
    source = landing.traffic_files_only(lines)
    assert table(curate.daily_metrics(landing.snapshots(compacted))) == table(curate.daily_metrics(landing.snapshots(source)))
    files = sum(name.endswith(".parquet") for _, _, names in os.walk(f"{workdir}/lines") for name in names)
    assert files == report.count() < source.select("file_uri").distinct().count() / 5
    before = table(compacted)
    again = compact_lines(compacted, f"{workdir}/lines")
    assert {r["month"]: r["lines"] for r in again.collect()} == {r["month"]: r["lines"] for r in report.collect() if r["lines"]}
    assert table(spark.read.parquet(f"{workdir}/lines")) == before
