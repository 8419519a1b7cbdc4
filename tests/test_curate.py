"""The daily transform: maxima per column, null handling, zone-free days and the plan shape."""

import datetime as dt

import pytest

from viewlake.functions.dates import day_of
from viewlake.operators import curate

D = dt.date


def snap(repo, views, timestamp="2024-01-10 10:00:00"):
    return (timestamp, None, repo, "views", (None, None, views))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-02T00:00:00Z", D(2024, 1, 2)),
        ("2024-01-02T00:00:00+00:00", D(2024, 1, 2)),
        ("2024-01-01T16:00:00-08:00", D(2024, 1, 1)),
        ("2024-01-02", D(2024, 1, 2)),
        ("2024-02-30T00:00:00Z", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_day_is_the_written_date(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.createDataFrame([(text,)], "t string").select(day_of("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_merge_keeps_larger_values_and_flags_changes(spark):
    base = spark.createDataFrame([("a", D(2024, 1, 1), 5, 2), ("a", D(2024, 1, 2), 5, None)], "repo string, date date, count bigint, uniques bigint")
    new = spark.createDataFrame([("a", D(2024, 1, 1), 4, 3), ("a", D(2024, 1, 3), 1, 1)], "repo string, date date, count bigint, uniques bigint")
    got = rows(curate.merge_max(base, new))
    assert got == [
        ("a", D(2024, 1, 1), 5, 3, True),
        ("a", D(2024, 1, 2), 5, None, False),
        ("a", D(2024, 1, 3), 1, 1, True),
    ]


def test_plan_has_one_exchange_and_no_python(spark, data_dir):
    from viewlake.sources.tables import traffic_snapshots

    df = curate.daily_metrics(curate.for_repo(traffic_snapshots(spark, f"{data_dir}/sf0.001"), "x/y"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(repo,x/y)" in plan.split("PushedFilters: ")[1].split("]")[0]


def test_json_tree_is_read_at_any_depth_with_the_declared_schema(spark, workdir):
    import os

    from viewlake.sources.files import scan_json_recursive

    os.makedirs(f"{workdir}/x/y/z")
    with open(f"{workdir}/x/y/z/in.json", "w") as fh:
        fh.write('{"repo": "a/b", "extra": 1, "stats": {"views": [{"timestamp": "2024-01-01T00:00:00Z", "count": 3, "uniques": 1}]}}\n')
        fh.write('{"repo": "a/b", "stats": {"views": [{"timestamp": "2024-01-01T00:00:00Z", "count": 2, "un\n')
    got = rows(curate.daily_metrics(scan_json_recursive(spark, workdir)))
    assert got == [("a/b", D(2024, 1, 1), 3, 1)]
