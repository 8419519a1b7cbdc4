"""Publishing tables: whatever moment a replacement stops at, a complete table remains."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from viewlake.functions.dates import iso_local_time, strict_date
from viewlake.operators.landing import as_integer, line_reason
from viewlake.sources.files import replace_parquet, restore_table, scan_json_recursive


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_failed_write_leaves_the_old_table(spark, workdir):
    table = f"{workdir}/table"
    replace_parquet(spark.range(3), table)
    broken = spark.range(2).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_parquet(broken, table)
    assert ids(spark.read.parquet(table)) == [0, 1, 2]
    assert os.listdir(workdir) == ["table"]


def test_a_result_that_cannot_be_written_costs_no_earlier_copy(spark, workdir):
    table = f"{workdir}/table"
    for n in (2, 3):
        replace_parquet(spark.range(n), table)
    with pytest.raises(Exception, match="duplicate|DUPLICATE|COLUMN_ALREADY_EXISTS"):
        replace_parquet(spark.range(2).select("id", "id"), table)
    assert [ids(spark.read.parquet(t)) for t in (table, f"{table}.previous")] == [[0, 1, 2], [0, 1]]
    assert sorted(os.listdir(workdir)) == ["table", "table.previous"]


def test_interrupted_swap_is_undone(spark, workdir):
    table = f"{workdir}/table"
    replace_parquet(spark.range(3), table)
    shutil.move(table, f"{table}.previous")
    assert restore_table(spark, table)
    assert ids(spark.read.parquet(table)) == [0, 1, 2]


def test_any_number_of_runs_leaves_one_earlier_copy(spark, workdir):
    table = f"{workdir}/table"
    spark.range(5).write.parquet(table)
    for n in range(1, 4):
        replace_parquet(spark.range(n), table)
    assert ids(spark.read.parquet(table)) == [0, 1, 2]
    assert sorted(os.listdir(workdir)) == ["table", "table.previous"]
    assert ids(spark.read.parquet(f"{table}.previous")) == [0, 1]


def test_a_table_can_be_replaced_by_a_result_read_from_it(spark, workdir):
    table = f"{workdir}/table"
    replace_parquet(spark.range(3), table)
    for n in (6, 9):
        replace_parquet(spark.read.parquet(table).union(spark.range(n - 3, n)), table)
    assert ids(spark.read.parquet(table)) == list(range(9))


def test_empty_month_table_can_be_read(spark, workdir):
    empty = spark.range(0).withColumn("month", F.lit("2024-01"))
    assert replace_parquet(empty, f"{workdir}/table", ["month"]).count() == 0


def test_hidden_folders_are_read(spark, workdir):
    for folder in ("org/x", "org/.github", "_own/a/.b", "org/_temporary/0"):
        os.makedirs(f"{workdir}/raw/{folder}")
        with open(f"{workdir}/raw/{folder}/views.json", "w") as f:
            f.write('{"repo": "%s"}\n' % folder)
    assert sorted(r["repo"] for r in scan_json_recursive(spark, f"{workdir}/raw").collect()) == ["_own/a/.b", "org/.github", "org/x"]


def test_many_folders_are_listed_in_few_tasks(spark, workdir):
    for i in range(60):
        os.makedirs(f"{workdir}/raw/r{i}")
        with open(f"{workdir}/raw/r{i}/views.json", "w") as f:
            f.write('{"repo": "r"}\n')
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("listing", "listing")
    found = scan_json_recursive(spark, f"{workdir}/raw")
    context.setLocalProperty("spark.jobGroup.id", None)
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert found.count() == 60


# Lines made up for the test, each broken or unusual in one way.
@pytest.mark.parametrize(
    ("line", "reason"),
    [('{"a":1}', None), ('{"a":1}]', "malformed"), ('{"a":1}] junk', "malformed"), ('{"a":NaN}', "malformed"), ("5] junk", "malformed"), ("5", "not_object"), ("null", "not_object"), (" ", "blank")],
)
def test_line_reasons(spark, line, reason):
    assert spark.createDataFrame([(line,)], "text string").select(line_reason("text")).first()[0] == reason


def test_numbers_and_times_are_read_exactly(spark):
    texts = ["10000000.0", "1.2345678E7", "12.5", "7", "7\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_integer("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [10000000, 12345678, None, 7, None, None]
    odd = spark.createDataFrame([("2024-01-02\n", "2024-01-02T03:04:05.000006\n")], "d string, t string")
    assert tuple(odd.select(strict_date("d"), iso_local_time("t")).first()) == (None, None)
