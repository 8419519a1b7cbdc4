"""Removes lines that a site repeats on many of its pages, such as menus and notices.

A line counts by the share of the site's pages that hold it, so a large site needs more
repetitions than a small one. On a small site few pages say little about that share, so what counts
is how large it is at least, with 95 % confidence. Near copies of a page repeat its content too. They differ from
pages under a common menu in what they hold besides: slightly changed versions of the repeated
lines, not text of their own. All of them together count as one page.

Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import stage_table

MAX_SHARE = 0.05
# Standard deviations of a 95 % confidence interval.
CONFIDENCE = 1.96


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _word_pairs(lines: Column) -> Column:
    """Hashes of all neighbouring words within ``lines``; the ends of a line count as words."""

    def pairs(line: Column) -> Column:
        words = F.split(F.trim(line), r"\s+")
        return F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda word, before: F.xxhash64(before, word))

    return F.array_distinct(F.flatten(F.transform(lines, pairs)))


def _often(pages: Column, max_share: float) -> Column:
    """Whether a line on ``pages`` of ``total`` stands on a larger share: the lower end of Wilson's interval.

    Two pages may be versions of one, or quote each other, so it takes three to make a common line.
    """
    n, z = F.col("total"), CONFIDENCE
    least = (pages + z * z / 2 - z * F.sqrt(F.greatest(pages * (n - pages) / n, F.lit(0)) + z * z / 4)) / (n + z * z)
    return (pages >= 3) & (least > max_share)


def _with_site(pages: DataFrame, sites: DataFrame) -> DataFrame:
    return pages.join(sites.withColumnRenamed("_site", "_of"), F.col("_site").eqNullSafe(F.col("_of"))).drop("_of")


def _lines_on_copies(pages: DataFrame, often: DataFrame) -> DataFrame:
    """For each site and line of ``often``, the number of near copies that hold it (``copies``), if any."""
    lines = F.split("text", "\n")
    held = _with_site(pages, often.groupBy("_site").agg(F.collect_list("line").alias("_repeated")))
    texts = held.select("_site", F.explode(F.filter(lines, lambda line: F.array_contains("_repeated", _line_id(line)))).alias("text"))
    known = texts.select("_site", F.trim("text").alias("text")).distinct().groupBy("_site").agg(F.collect_list(_line_id(F.col("text"))).alias("_repeated"), _word_pairs(F.collect_list("text")).alias("_pairs"))
    own = F.filter(lines, lambda line: (F.trim(line) != "") & ~F.array_contains("_repeated", _line_id(line)))
    found = F.array_intersect(F.transform(lines, _line_id), "_repeated")
    judged = _with_site(pages, stage_table(known, "site-lines")).select("_site", "page", "_pairs", found.alias("found"), own.alias("own")).where(F.size("found") > 0)
    judged = judged.withColumn("own", _word_pairs(F.col("own")))
    copies = judged.where(2 * F.size(F.array_intersect("own", "_pairs")) >= F.size("own"))
    return copies.select("_site", "page", F.explode("found").alias("line")).distinct().groupBy("_site", "line").agg(F.count("*").alias("copies"))


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_share: float = MAX_SHARE) -> DataFrame:
    """For each site with any, the ids of the lines on more than ``max_share`` of its pages.

    Exact copies of a page count as one page, and so do all near copies that hold a line. A
    site has at most its average number of lines per page divided by ``max_share`` such lines.
    """
    pages = docs.select(F.col(site).alias("_site"), F.xxhash64(text).alias("page"), F.col(text).alias("text")).where("text is not null")
    lines = pages.select("_site", "page", F.explode(F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), _line_id))).alias("line"))
    on_pages = lines.distinct().groupBy("_site", "line").agg(F.count("*").alias("pages")).where("pages > 2")
    totals = pages.select("_site", "page").distinct().groupBy("_site").agg(F.count("*").alias("total"))
    often = stage_table(_with_site(on_pages, totals).where(_often(F.col("pages"), max_share)), "frequent-lines")
    copies = _lines_on_copies(pages, often).select(F.col("_site").alias("_of"), F.col("line").alias("_line"), "copies")
    counted = often.join(copies, F.col("_site").eqNullSafe(F.col("_of")) & (F.col("line") == F.col("_line")), "left")
    different = F.col("pages") - F.coalesce(F.col("copies") - 1, F.lit(0))
    return counted.where(_often(different, max_share)).groupBy("_site").agg(F.collect_list("line").alias("_repeated"))


def drop_site_lines(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE) -> DataFrame:
    """All rows of ``docs``, ``text`` without the lines that its site repeats, and ``n_dropped`` (replacing one of that name).

    Lines are compared without surrounding blanks; blank lines stay. A page of nothing but
    repeated lines becomes empty. Null texts stay null; rows without a site are one site.
    """
    repeated = stage_table(boilerplate_lines(docs, site, text, max_share), "repeated-lines")
    joined = docs.select(F.struct("*").alias("row")).join(repeated, F.col("row")[site].eqNullSafe(F.col("_site")), "left")
    own = F.split(F.col("row")[text], "\n")
    kept = F.filter(own, lambda line: (F.trim(line) == "") | ~F.array_contains("_repeated", _line_id(line)))
    # Computed only for sites with repeated lines.
    trimmed = joined.withColumn("_kept", F.when(F.col("_repeated").isNotNull(), kept))
    changed = F.col("_kept").isNotNull()
    columns = [F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col("row")[text]).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_dropped"]
    dropped = F.when(changed, F.size(own) - F.size("_kept")).otherwise(0)
    return trimmed.select(*columns, dropped.cast("long").alias("n_dropped"))
