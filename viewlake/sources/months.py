"""Daily tables kept by month, of which a refresh rewrites only the months it touches.

Each month has room for two copies, on side ``a`` and side ``b``, and a small list tells which
side of each month is live. A refresh writes the touched months to their other side and then
replaces the list, so all of them change at once. A stop at any moment leaves the list, and the
files that it names, as they were. The list itself is written to two places in turn.

    <table>/days/side=a/month=2024-05/...
    <table>/live/0, <table>/live/1
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.schemas import DAILY_METRICS
from viewlake.sources.files import path_exists

_LIVE = "version bigint, months array<struct<month: string, side: string>>"


def month_of(date_col: str = "date") -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def _live(spark: SparkSession, uri: str) -> tuple[int, dict[str | None, str]]:
    """The number of refreshes so far, and the live side of each month."""
    if not path_exists(spark, f"{uri}/live"):
        return 0, {}
    lists = spark.read.schema(_LIVE).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true").json(f"{uri}/live")
    latest = lists.orderBy(F.desc("version")).first()
    return (latest["version"], {m["month"]: m["side"] for m in latest["months"]}) if latest else (0, {})


def month_table_exists(spark: SparkSession, uri: str) -> bool:
    return _live(spark, uri.rstrip("/"))[0] > 0


def _on(months: dict[str | None, str]) -> Column:
    """True for the rows of these months on these sides; Spark lists no other folders' files."""
    return F.concat("side", F.coalesce("month", F.lit(""))).isin([side + (month or "") for month, side in months.items()])


def read_months(spark: SparkSession, uri: str, only: set[str | None] | None = None) -> DataFrame:
    """The daily table with its ``month`` (null for rows without a date), or only some of its months.

    It can be read until the second refresh after this call.
    """
    uri = uri.rstrip("/")
    live = {m: side for m, side in _live(spark, uri)[1].items() if only is None or m in only}
    schema = T.StructType([*DAILY_METRICS.fields, T.StructField("side", T.StringType()), T.StructField("month", T.StringType())])
    if not live:
        return spark.createDataFrame([], schema).drop("side")
    return spark.read.schema(schema).parquet(f"{uri}/days").where(_on(live)).drop("side")


def write_months(daily: DataFrame, uri: str, months: set[str | None], keep_others: bool = True) -> None:
    """Replaces ``months`` of the table at ``uri`` by the rows of ``daily``, which has no others.

    Without ``keep_others``, the table has only these months afterwards.
    """
    spark, uri = daily.sparkSession, uri.rstrip("/")
    version, live = _live(spark, uri)
    sides = {m: "b" if live.get(m) == "a" else "a" for m in months}
    rows = daily.select("repo", "date", "count", "uniques", month_of().alias("month"))
    on_b = F.coalesce("month", F.lit("")).isin([m or "" for m, side in sides.items() if side == "b"])
    placed = rows.withColumn("side", F.when(on_b, "b").otherwise("a"))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{uri}/days", partitionBy=["side", "month"])
    listed = [(version + 1, list(({**live, **sides} if keep_others else sides).items()))]
    spark.createDataFrame(listed, _LIVE).coalesce(1).write.mode("overwrite").json(f"{uri}/live/{(version + 1) % 2}")
