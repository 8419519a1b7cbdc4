"""Drops texts of poor quality by limits that follow each language and source.

What is normal differs between languages and sources, so each measure is limited by the
quartiles of its own group, read from a mergeable quantile sketch. The fewer texts a group has, the
more its limits lean on those of its language, from the merged sketches. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import stage_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# How far beyond the upper (or below the lower) quartile a text may lie: so many times the
# distance between the quartiles, and at least the slack given for the measure.
SPREAD = 3.0
SLACK = {"symbol_share": 0.05, "line_share": 0.3, "repeat_share": 0.1, "word_length": 2.0}
# A group's limits and its language's count alike in a group of this many texts.
EVEN_GROUP = 20
SKETCH_SIZE = 800


def _repeated_words(words: Column) -> Column:
    """Words within windows that the text holds twice or more, each word once."""
    n = F.size(words)
    windows = F.when(
        n > REPEAT_WINDOW, F.transform(F.sequence(F.lit(1), n - REPEAT_WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        by_value = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(by_value: Column) -> Column:
            def same(x: Column, at: Column) -> Column:
                return F.coalesce(x["h"] == F.get(by_value, at)["h"], F.lit(False))

            marked = F.transform(by_value, lambda x, at: F.when(same(x, at - 1) | same(x, at + 1), x["i"]))
            return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

        def length(starts: Column) -> Column:
            new = F.transform(starts, lambda i, at: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, at + 1) - i, F.lit(REPEAT_WINDOW))))
            return F.aggregate(new, F.lit(0), lambda total, x: total + x)

        return _let(_let(by_value, twice), length)

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _let(value: Column, body) -> Column:
    """Computes ``value`` once for use at several places of ``body``."""
    return F.transform(F.array(value), body)[0]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds struct column ``measures``: counts of words, their characters, symbols, lines, repeated lines and repeated words.

    Null texts have no words. Only lines that hold a word count; one is repeated if it equals an
    earlier line of the text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    with_words = docs.withColumn("_words", F.array_remove(F.split(value, SPACE), ""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return with_words.withColumn(
        "measures",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            (F.char_length(value) - F.char_length(F.regexp_replace(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        ),
    ).drop("_words")


def _shares() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """The lowest and highest accepted value of each share, for each language and source."""
    names = list(SLACK)
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in names))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(f"all_{c}") for c in names)).withColumnRenamed("lang", "_lang")
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))

    weight = F.col("n") / (F.col("n") + EVEN_GROUP)

    def limits(name: str) -> Column:
        def reach(sketch: Column) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            beyond = F.greatest(SPREAD * (high - low), F.lit(SLACK[name]))
            return F.struct((low - beyond).alias("low"), (high + beyond).alias("high"))

        own, common = reach(F.col(name)), reach(F.col(f"all_{name}"))
        return F.struct(*((weight * own[end] + (1 - weight) * common[end]).alias(end) for end in ("low", "high"))).alias(f"{name}_limits")

    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(limits(c) for c in names))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per text: its key, the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with too many repeated ones.
    Others are kept unless a measure lies outside the limits of their language and source.
    Null languages and sources are groups of their own. Every row is kept in the result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    measured = stage_table(measure(rows).select("key", "lang", "source", "measures.*").withColumns(_shares()), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    limits = group_limits(judged.where("not base_failed"))
    joined = judged.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for name in SLACK:
        usual = usual & F.col(name).between(F.col(f"{name}_limits.low"), F.col(f"{name}_limits.high"))
    return joined.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")
    )
