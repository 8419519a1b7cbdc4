"""Reports on small hand-worked tables."""

import datetime as dt

from viewlake.operators import reports

DAILY = "repo string, date date, count bigint, uniques bigint"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_spikes_need_a_week_of_earlier_days_and_more_than_twice_their_average(spark):
    rows = [("a", day(i), 10, 1) for i in range(7)] + [("a", day(7), 21, 1), ("a", day(30), 900, 1)]
    rows += [("b", day(i), 10, 1) for i in range(7)] + [("b", day(7), 20, 1)]
    rows += [("c", day(i), 10, 1) for i in range(6)] + [("c", day(7), 99, 1), (None, day(8), 999, 1), ("a", None, 999, 1)]
    found = reports.traffic_spikes(spark.createDataFrame(rows, DAILY)).collect()
    assert [tuple(r) for r in found] == [("a", day(7), 21, 7, 10.0)]


def test_monthly_levels_add_up_and_skip_no_month(spark):
    rows = [("o/a", dt.date(2024, 1, 5), 3, 1), ("o/b", dt.date(2024, 1, 6), 4, 1), ("lone", dt.date(2024, 1, 6), None, 1), ("o/a", dt.date(2024, 2, 1), 5, 1), ("o/b", dt.date(2024, 3, 1), 6, 1)]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.monthly_traffic(spark.createDataFrame(rows, DAILY)).collect()}
    assert found == {
        ("repo", "2024-01", "o", "o/a"): (1, 3, None),
        ("repo", "2024-01", "o", "o/b"): (1, 4, None),
        ("repo", "2024-01", None, "lone"): (1, 0, None),
        ("repo", "2024-02", "o", "o/a"): (1, 5, 3),
        ("repo", "2024-03", "o", "o/b"): (1, 6, None),
        ("owner", "2024-01", "o", None): (2, 7, None),
        ("owner", "2024-01", None, None): (1, 0, None),
        ("owner", "2024-02", "o", None): (1, 5, 7),
        ("owner", "2024-03", "o", None): (1, 6, 5),
        ("all", "2024-01", None, None): (3, 7, None),
        ("all", "2024-02", None, None): (1, 5, 7),
        ("all", "2024-03", None, None): (1, 6, 5),
    }


def test_changes_tell_added_lost_and_changed_days(spark):
    old = spark.createDataFrame([("a", day(0), 1, 1), ("a", day(1), 2, None), (None, None, 3, 3), ("b", day(0), None, None)], DAILY)
    new = spark.createDataFrame([("a", day(0), 1, 1), ("a", day(1), 2, 5), (None, None, 3, 3), ("c", day(0), None, None)], DAILY)
    found = sorted(tuple(r) for r in reports.daily_changes(old, new).collect())
    assert found == [("a", day(1), "changed", 2, 2, None, 5), ("b", day(0), "lost", None, None, None, None), ("c", day(0), "added", None, None, None, None)]


def test_only_a_passed_run_ends_a_series_of_failures(spark):
    def at(n):
        return dt.datetime(2024, 1, n)

    rows = [(1, at(1), 7, False), (2, at(2), 8, True), (3, at(3), 7, None), (4, at(4), 7, True), (5, at(5), 7, True), (5, at(6), 7, False), (1, at(1), 7, False)]
    reports_table = spark.createDataFrame(rows, "run_id bigint, run_at timestamp, rule_id bigint, passed boolean")
    found = sorted(tuple(r) for r in reports.gate_history(reports_table).collect())
    assert found == [(1, at(1), 7, at(1), 1), (3, at(3), 7, at(1), 2), (5, at(5), 7, at(5), 1)]
