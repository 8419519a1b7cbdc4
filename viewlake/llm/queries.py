"""The operators applied to the tables of one folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import byte_bpe, decontamination, near_duplicates, ngram_model, quality_rules, repeated_passages, secret_scan, site_lines, toxicity, warc
from viewlake.session import scratch_dir
from viewlake.sources.tables import table


def _draw(key: str, parts: int) -> Column:
    """A part of the rows that depends only on their key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each known form, and where all of them are."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
        F.size(of_kind("random")).cast("long").alias("n_random"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a model learnt from six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (_draw("doc_id", 7) == 2).alias("held_out"))
    model = ngram_model.fit_pair_model(docs.where("not held_out"))
    scored = docs.select("doc_id", "held_out", ngram_model.text_score(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages that occur elsewhere."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_rules.judge_quality(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_benchmark(F.col("text"), table(spark, folder, "benchmark"))
    docs = table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the bytes they decode to."""
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records read back."""
    archive = scratch_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the held-out fifth of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(_draw("doc_id", 5) != 0))
    scored = docs.select("doc_id", (_draw("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def site_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that its source repeats on many documents."""
    return site_lines.drop_site_lines(table(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "n_dropped", "text")
