"""Prepares documents for training in five stages, each over all that the one before has kept.

``STAGES`` lists them in order. A stage takes (spark, docs, folder) and returns a DataFrame,
which is written as Parquet and read again as the next one's ``docs``. All but the last
return the columns of ``docs``. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import byte_bpe, decontamination, near_duplicates, site_lines, toxicity
from viewlake.llm.storage import stage_table
from viewlake.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not. Empty ones stay."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the lines that a source repeats on many documents, and counts the characters anew."""
    trimmed = site_lines.drop_site_lines(docs).select(*docs.columns)
    return trimmed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else trimmed


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_duplicates.keep_representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a benchmark makes up a twentieth or more."""
    found = decontamination.find_benchmark(F.col("text"), table(spark, folder, "benchmark"))
    return docs.where(~decontamination.is_contaminated(found))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document. Fails if any document does not decode to its text."""
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks)
    text = F.coalesce("text", F.lit("")).cast("binary")
    same = byte_bpe.decode(F.col("ids"), ranks) == text
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("ids do not decode to their text")).cast("binary"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), checked.alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
