"""The exported daily series: one current row per repo and day.

The reporting system re-exports a (repo, day) when it corrects it, and now and
then exports a row twice. The current row is the latest export; a tie at the
same export time goes to the larger count, then the larger uniques, with null
lowest. Picking it is a plain ``max`` over an ordered struct, an aggregate
Spark combines map-side before the one shuffle on (repo, date), instead of a
window that would have to shuffle and sort every exported row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("repo", "date")


def _latest_first(exported_at: Column, count: Column, uniques: Column) -> Column:
    """Struct whose maximum is the current row: latest, then larger count, then larger uniques."""
    return F.struct(exported_at.alias("exported_at"), count.alias("count"), uniques.alias("uniques"))


def _earliest_first(exported_at: Column, count: Column, uniques: Column) -> Column:
    """Struct whose minimum is the first row: earliest, then larger count, then larger uniques (null lowest)."""
    return F.struct(
        exported_at.alias("exported_at"),
        count.isNull().alias("count_null"),
        (-count).alias("neg_count"),
        uniques.isNull().alias("uniques_null"),
        (-uniques).alias("neg_uniques"),
        count.alias("count"),
        uniques.alias("uniques"),
    )


def valid_values(count: Column, uniques: Column) -> Column:
    """Both present, count not negative and uniques not above count."""
    return count.isNotNull() & uniques.isNotNull() & (count >= 0) & (uniques <= count)


def clean_series(series: DataFrame) -> DataFrame:
    """One current row per (repo, date) with ``versions`` (input rows, repeats counted) and ``valid``.

    Rows without a date are left out.
    """
    cur = (
        series.where(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.max(_latest_first(F.col("exported_at"), F.col("count"), F.col("uniques"))).alias("cur"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    return cur.select(
        "repo",
        "date",
        F.col("cur.count").alias("count"),
        F.col("cur.uniques").alias("uniques"),
        F.col("cur.exported_at").alias("exported_at"),
        "versions",
        valid_values(F.col("cur.count"), F.col("cur.uniques")).alias("valid"),
    )


def current_values(series: DataFrame) -> DataFrame:
    """The series as a daily table: repo, date, count, uniques of the current rows."""
    return clean_series(series).select("repo", "date", "count", "uniques")


def corrections(series: DataFrame) -> DataFrame:
    """(repo, date) keys exported with at least two distinct (count, uniques) pairs.

    Shows the first and the last exported values and the number of distinct pairs.
    """
    c, u, e = F.col("count"), F.col("uniques"), F.col("exported_at")
    agg = (
        series.where(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count_distinct(F.struct(c.alias("count"), u.alias("uniques"))).alias("versions"),
            F.min(_earliest_first(e, c, u)).alias("first"),
            F.max(_latest_first(e, c, u)).alias("last"),
        )
    )
    return agg.where(F.col("versions") >= 2).select(
        "repo",
        "date",
        "versions",
        F.col("first.count").alias("first_count"),
        F.col("first.uniques").alias("first_uniques"),
        F.col("last.count").alias("last_count"),
        F.col("last.uniques").alias("last_uniques"),
        F.col("last.exported_at").alias("last_exported_at"),
    )
