"""Landing lines: classification, parsing, file reading and curation."""

import datetime as dt
import json
import os

import pytest

from viewlake.operators import curate, landing
from viewlake.sources.landing import read_landing_files

# Every line below is made up for the test.
LINES = [
    ("﻿{\"repo\": \"a/b\", \"stats\": {\"count\": \"12\", \"uniques\": 2.0, \"views\": []}}", None),
    ("   ", "blank"),
    ("", "blank"),
    ("﻿", "blank"),
    ('{"repo": "a/b", "stats": {"count": 1', "malformed"),
    ('{"repo": "a/b"} trailing', "malformed"),
    ('{"repo": "a/b"}}', "malformed"),
    ("{'repo': 'a/b'}", "malformed"),
    ("[1, 2]", "not_object"),
    ('"text"', "not_object"),
    ("null", "not_object"),
    ('  {"\\u0072epo": "a/b", "path": "views"}  ', None),
]


def lines_df(spark, items, uri="landing/traffic/a/b/2024-01-01/views.json"):
    rows = [(uri, i + 1, t, dt.datetime(2024, 1, 1, 12)) for i, t in enumerate(items)]
    return spark.createDataFrame(rows, "file_uri string, line_no bigint, text string, arrived_at timestamp")


def test_line_reasons_match_strict_json(spark):
    df = lines_df(spark, [t for t, _ in LINES])
    got = {r["line_no"]: r["reason"] for r in landing.classified(df).collect()}
    for i, (text, reason) in enumerate(LINES):
        assert got[i + 1] == reason, text
        clean = text.lstrip("﻿").strip()
        if reason is None:
            assert isinstance(json.loads(clean), dict)


@pytest.mark.parametrize(
    "raw,expected",
    [("12", 12), ("12.0", 12), ("-1", -1), ("12.5", None), ("abc", None), ("", None), (None, None)],
)
def test_integers_written_as_text_or_with_zero_fraction(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "t string").select(landing.as_integer("t")).first()[0]
    assert got == expected


def test_parsed_lines_keep_position_and_convert_numbers(spark):
    got = landing.parsed_lines(lines_df(spark, [t for t, _ in LINES])).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [1, 12]
    assert (got[0]["stats_count"], got[0]["stats_uniques"], got[0]["views_len"]) == (12, 2, 0)
    assert got[1]["repo"] == "a/b" and got[1]["views_len"] is None


def test_hidden_and_late_files(spark):
    df = lines_df(spark, ["{}"], "landing/traffic/a/.hid/2024-01-01/views.json").unionByName(
        lines_df(spark, ["{}"], "landing/_staging/traffic/a/b/2023-12-25/views.json")
    )
    hidden = sorted(tuple(r) for r in landing.hidden_path_files(df).collect())
    assert hidden == [
        ("landing/_staging/traffic/a/b/2023-12-25/views.json", "_staging", True, 1),
        ("landing/traffic/a/.hid/2024-01-01/views.json", ".hid", False, 1),
    ]
    late = lines_df(spark, ["{}"], "landing/traffic/a/b/2023-12-29/views.json")
    assert [r["days_late"] for r in landing.late_files(late).collect()] == [3]


def write(root, rel, text, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def record(repo, day, count, uniques):
    return json.dumps({"repo": repo, "stats": {"views": [{"timestamp": f"{day}T00:00:00Z", "count": count, "uniques": uniques}]}})


def test_files_are_read_whole_including_hidden_repo_folders(spark, workdir):
    write(workdir, "landing/traffic/org/.github/2024-01-01/views.json", record("org/.github", "2024-01-01", 3, 1) + "\n\n", 1_700_000_000)
    write(workdir, "landing/traffic/_org/x/2024-01-01/views.json", "﻿" + record("_org/x", "2024-01-01", "4", 2.0) + "\n", 1_700_000_000)
    write(workdir, "landing/traffic/org/x/sub/2024-01-02/views.json", record("org/x/sub", "2024-01-02", 5, 5) + "\n{broken\n", 1_700_000_000)
    lines = read_landing_files(spark, workdir)
    got = sorted((r["file_uri"], r["line_no"]) for r in lines.collect())
    assert got == [
        ("landing/traffic/_org/x/2024-01-01/views.json", 1),
        ("landing/traffic/org/.github/2024-01-01/views.json", 1),
        ("landing/traffic/org/.github/2024-01-01/views.json", 2),
        ("landing/traffic/org/x/sub/2024-01-02/views.json", 1),
        ("landing/traffic/org/x/sub/2024-01-02/views.json", 2),
    ]
    daily = sorted(tuple(r) for r in curate.daily_metrics(landing.snapshots(lines)).collect())
    assert daily == [
        ("_org/x", dt.date(2024, 1, 1), 4, 2),
        ("org/.github", dt.date(2024, 1, 1), 3, 1),
        ("org/x/sub", dt.date(2024, 1, 2), 5, 5),
    ]
    reasons = sorted(r["reason"] for r in landing.quarantined(lines).collect())
    assert reasons == ["blank", "malformed"]


def test_an_odd_element_does_not_hide_the_others(spark):
    line = '{"repo": "a/b", "stats": {"count": 7, "views": [1, {"timestamp": "2024-01-01", "count": "3", "uniques": 2.0}, null]}}'
    df = lines_df(spark, [line])
    assert [(r["stats_count"], r["views_len"]) for r in landing.parsed_lines(df).collect()] == [(7, 3)]
    daily = sorted((tuple(r) for r in curate.daily_metrics(landing.snapshots(df)).collect()), key=str)
    assert ("a/b", dt.date(2024, 1, 1), 3, 2) in daily and ("a/b", None, None, None) in daily


def test_schema_names_differ_by_case_and_lines_may_hold_carriage_returns(spark, workdir):
    df = lines_df(spark, ['{"Repo": 1,\r"repo": "x"}', '{"repo": "y", "a.b": true}'])
    got = {r["field"]: (r["type"], r["present"]) for r in landing.inferred_fields(df).collect()}
    assert got == {"Repo": ("bigint", 1), "repo": ("string", 2), "a.b": ("boolean", 1)}


def test_schema_inference_merges_types(spark):
    df = lines_df(spark, ['{"a": 1, "b": {"c": [1, 2.5]}}', '{"a": "x", "b": {"c": []}, "d": null}', "junk"])
    got = {r["field"]: (r["type"], r["present"]) for r in landing.inferred_fields(df).collect()}
    assert got == {
        "a": ("string", 2),
        "b": ("struct", 2),
        "b.c": ("array", 2),
        "b.c[]": ("double", 1),
        "d": ("string", 0),
    }


def test_schema_inference_keeps_odd_fields(spark):
    # Made-up lines: an object that is always empty, names that differ by case or need quotes, a name given twice.
    df = lines_df(spark, ['{"a": {}, "n": 12.0, "A": 1}', '{"a": null, "o`b.c": {"OBJECT<": [null]}, "n": 3}', '{"k": 1, "k": "x", "big": 12345678901234567890123}', "5"])
    got = {r["field"]: (r["type"], r["present"]) for r in landing.inferred_fields(df).collect()}
    assert got == {
        "a": ("struct", 1),
        "A": ("bigint", 1),
        "n": ("double", 2),
        "o`b.c": ("struct", 1),
        "o`b.c.OBJECT<": ("array", 1),
        "o`b.c.OBJECT<[]": ("string", 0),
        "k": ("string", 1),
        "big": ("double", 1),
    }
    assert landing.inferred_fields(df.limit(0)).count() == 0
