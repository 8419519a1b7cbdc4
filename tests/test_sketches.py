"""Approximate counts and quantiles stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from viewlake.operators import curate, sketches
from viewlake.sources.tables import traffic_snapshots


def test_distinct_counts_within_five_percent(spark, data_dir):
    snaps = traffic_snapshots(spark, f"{data_dir}/sf0.01")
    pairs = sketches.known_pairs(snaps)
    est = sketches.repo_day_count(snaps).first()
    exact_days = pairs.select("repo", "date").distinct().count()
    exact_repos = pairs.select("repo").distinct().count()
    assert abs(est["repo_days"] - exact_days) <= 0.05 * exact_days
    assert abs(est["repos"] - exact_repos) <= 0.05 * exact_repos
    per_day = sketches.distinct_repos_per_day(snaps).withColumnRenamed("repos", "est")
    exact = pairs.groupBy("date").agg(F.countDistinct("repo").alias("exact"))
    for r in per_day.join(exact, "date").collect():
        assert abs(r["est"] - r["exact"]) <= max(0.05 * r["exact"], 1 if r["exact"] < 20 else 0)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    daily = curate.daily_metrics(traffic_snapshots(spark, f"{data_dir}/sf0.01"))
    got = {r["repo"]: r for r in sketches.count_quantiles(daily).collect()}
    values = {}
    for r in daily.where("repo IS NOT NULL AND count IS NOT NULL").collect():
        values.setdefault(r["repo"], []).append(r["count"])
    assert set(got) == set(values)
    for repo, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[repo]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(math.ceil(0.01 * n), 1)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[repo][col]]
            assert any(abs(k - target) <= slack for k in ranks), (repo, col)
