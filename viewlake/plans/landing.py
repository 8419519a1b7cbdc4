"""Queries over the raw landing zone: parsing, quarantine, audits and curation.

The landing line table (``file_uri, line_no, text, arrived_at``) is what the
landing files hold, one row per text line; :mod:`viewlake.sources.landing`
builds the same table from the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import curate, landing
from viewlake.plans.series import CURRENT_SERIES
from viewlake.plans.sqlparts import DAILY, day_sql
from viewlake.session import scratch_dir
from viewlake.sources.files import replace_parquet
from viewlake.sources.tables import snapshot_lines


def parse_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable landing line as a flat snapshot record with its file and line number."""
    return landing.parsed_lines(snapshot_lines(spark, folder))


def quarantine_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable landing lines and why, written to their own table while curation goes on without them."""
    out = scratch_dir(spark, "landing")
    result = curate_lines(snapshot_lines(spark, folder), f"{out}/daily_metrics", f"{out}/quarantine")
    return result["quarantine"]


def curate_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Curated daily metrics of the usable landing lines; the others are set aside."""
    out = scratch_dir(spark, "curate-raw")
    return curate_lines(snapshot_lines(spark, folder), f"{out}/daily_metrics", f"{out}/quarantine")["daily_metrics"]


def curate_lines(lines: DataFrame, curated_uri: str, quarantine_uri: str) -> dict[str, DataFrame]:
    """Curates daily metrics from landing lines and sets the unusable lines aside.

    Writes the quarantine table first, then replaces the curated table with the
    daily metrics of the usable lines of ``landing/traffic/`` files (staged
    copies are ignored). Returns both published tables.
    """
    quarantine = replace_parquet(landing.quarantined(lines), quarantine_uri)
    daily = curate.daily_metrics(landing.snapshots(landing.traffic_files_only(lines)))
    curated = replace_parquet(daily, curated_uri)
    return {"daily_metrics": curated, "quarantine": quarantine}


def hidden_path_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files a default scan would skip because a folder name begins with '.' or '_'."""
    return landing.hidden_path_files(snapshot_lines(spark, folder))


def late_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic files that landed two or more days after the capture day in their path."""
    return landing.late_files(snapshot_lines(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: capture day, usable and bad line counts, repos and arrival; written as a table."""
    audit = landing.file_audit(snapshot_lines(spark, folder))
    return replace_parquet(audit, scratch_dir(spark, "landing-file-audit"))


def infer_snapshot_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged nested schema of all usable landing lines, with how many records carry each field."""
    return landing.inferred_fields(snapshot_lines(spark, folder))


def compact_lines(lines: DataFrame, target_uri: str) -> DataFrame:
    """Rewrites the lines of ``landing/traffic/`` files as few large files per capture month, and reports per month.

    Blank lines are left out; all others keep their file, number and text, so they can be parsed, set
    aside or curated from ``target_uri`` as from the many files they came from. A file's month is that of
    the day in its path, null without one. Before the report is returned, the lines read back are compared with
    the source, by number and by a sum of hashes that their order does not change.
    """
    month = F.date_format(landing.capture_day_of_path("file_uri"), "yyyy-MM")
    source = landing.traffic_files_only(lines).select("file_uri", "line_no", "text", month.alias("month"), (landing.clean_text("text") == "").alias("blank"))
    digest = F.xxhash64("file_uri", "line_no", "text").cast("decimal(38,0)")
    # One row per month, taken before the target changes: it may be the source itself.
    months = source.groupBy("month").agg(
        F.count_distinct("file_uri").alias("source_files"),
        F.count_if(~F.col("blank")).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.sum(F.when(~F.col("blank"), digest)).alias("digest"),
    ).collect()
    # Adaptive execution cuts large months into files of its advisory size, and joins small ones.
    kept = source.where("not blank").drop("blank").hint("rebalance", "month").sortWithinPartitions("month", "file_uri", "line_no")
    compacted = replace_parquet(kept, target_uri, partition_by=["month"])
    found = {r["month"]: (r["n"], r["digest"]) for r in compacted.groupBy("month").agg(F.count("*").alias("n"), F.sum(digest).alias("digest")).collect()}
    if found != {m["month"]: (m["lines"], m["digest"]) for m in months if m["lines"]}:
        raise RuntimeError(f"the lines compacted to {target_uri} differ from their source")
    rows = [(m["month"], m["source_files"], m["lines"], m["blank_lines"]) for m in months]
    return lines.sparkSession.createDataFrame(rows, "month string, source_files bigint, lines bigint, blank_lines bigint")


def compact_landing_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The landing lines rewritten as few large files per capture month; one row per month."""
    return compact_lines(snapshot_lines(spark, folder), scratch_dir(spark, "compacted-landing"))


# DuckDB statements of the same results over the ``snapshot_lines`` view.

CLEAN_SQL = r"regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g')"

CLASSIFIED_SQL = (
    f"SELECT *, CASE WHEN clean = '' THEN 'blank' WHEN NOT coalesce(json_valid(clean), false) THEN 'malformed' "
    f"WHEN json_type(clean) <> 'OBJECT' THEN 'not_object' END AS reason "
    f"FROM (SELECT *, {CLEAN_SQL} AS clean FROM snapshot_lines)"
)


def integer_sql(path: str) -> str:
    v = f"json_extract_string(clean, '{path}')"
    return f"(CASE WHEN regexp_matches({v}, '^-?[0-9]+(\\.0+)?$') THEN TRY_CAST(regexp_extract({v}, '^(-?[0-9]+)', 1) AS BIGINT) END)"


PARSE_RAW_LINES_SQL = (
    "SELECT file_uri, line_no, json_extract_string(clean, '$.timestamp') AS timestamp, "
    "json_extract_string(clean, '$.utcisonow') AS utcisonow, json_extract_string(clean, '$.repo') AS repo, "
    "json_extract_string(clean, '$.path') AS path, "
    f"{integer_sql('$.stats.count')} AS stats_count, {integer_sql('$.stats.uniques')} AS stats_uniques, "
    "CASE WHEN json_type(clean, '$.stats.views') = 'ARRAY' THEN json_array_length(clean, '$.stats.views') END::BIGINT AS views_len "
    f"FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL"
)

QUARANTINE_RAW_LINES_SQL = (
    f"SELECT file_uri, line_no, reason, length(text)::BIGINT AS text_length FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL"
)

HIDDEN_PATH_FILES_SQL = (
    "SELECT file_uri, segment, starts_with(file_uri, 'landing/_staging/') AS staged, lines FROM ("
    "SELECT file_uri, count(*) AS lines, "
    "list_filter(string_split(file_uri, '/')[1:-2], lambda s: starts_with(s, '.') OR starts_with(s, '_'))[1] AS segment "
    "FROM snapshot_lines GROUP BY file_uri) WHERE segment IS NOT NULL"
)

LATE_LANDING_FILES_SQL = (
    "SELECT file_uri, capture_day, arrived_at, (CAST(timezone('UTC', arrived_at) AS DATE) - capture_day)::BIGINT AS days_late, lines "
    "FROM (SELECT file_uri, TRY_CAST(string_split(file_uri, '/')[-2] AS DATE) AS capture_day, max(arrived_at) AS arrived_at, "
    "count(*) AS lines FROM snapshot_lines WHERE starts_with(file_uri, 'landing/traffic/') GROUP BY file_uri) "
    "WHERE (CAST(timezone('UTC', arrived_at) AS DATE) - capture_day) >= 2"
)

LANDING_FILE_AUDIT_SQL = (
    "SELECT file_uri, starts_with(file_uri, 'landing/_staging/') AS staged, "
    "CASE WHEN regexp_matches(string_split(file_uri, '/')[-2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN TRY_CAST(string_split(file_uri, '/')[-2] AS DATE) END AS capture_day, "
    "count(*) AS lines, count(*) FILTER (WHERE reason = 'blank') AS blank, "
    "count(*) FILTER (WHERE reason IN ('malformed', 'not_object')) AS malformed, "
    "count(*) FILTER (WHERE reason IS NULL) AS usable, "
    "count(DISTINCT CASE WHEN reason IS NULL THEN json_extract_string(clean, '$.repo') END) AS repos, "
    f"max(arrived_at) AS arrived_at FROM ({CLASSIFIED_SQL}) GROUP BY file_uri"
)

COMPACT_LANDING_ZONE_SQL = (
    "SELECT strftime(CASE WHEN regexp_matches(string_split(file_uri, '/')[-2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN TRY_CAST(string_split(file_uri, '/')[-2] AS DATE) END, '%Y-%m') AS month, count(DISTINCT file_uri) AS source_files, "
    "count(*) FILTER (WHERE clean <> '') AS lines, count(*) FILTER (WHERE clean = '') AS blank_lines "
    f"FROM (SELECT *, {CLEAN_SQL} AS clean FROM snapshot_lines WHERE starts_with(file_uri, 'landing/traffic/')) GROUP BY 1"
)

_RAW_OBSERVATIONS_SQL = (
    "SELECT json_extract_string(clean, '$.repo') AS repo, json_extract_string(e, '$.timestamp') AS timestamp, "
    "CASE WHEN regexp_matches(json_extract_string(e, '$.count'), '^-?[0-9]+(\\.0+)?$') "
    "THEN TRY_CAST(regexp_extract(json_extract_string(e, '$.count'), '^(-?[0-9]+)', 1) AS BIGINT) END AS count, "
    "CASE WHEN regexp_matches(json_extract_string(e, '$.uniques'), '^-?[0-9]+(\\.0+)?$') "
    "THEN TRY_CAST(regexp_extract(json_extract_string(e, '$.uniques'), '^(-?[0-9]+)', 1) AS BIGINT) END AS uniques "
    f"FROM (SELECT clean, unnest(CASE WHEN json_type(clean, '$.stats.views') = 'ARRAY' "
    f"THEN json_extract(clean, '$.stats.views[*]') END) AS e FROM ({CLASSIFIED_SQL}) "
    "WHERE reason IS NULL AND starts_with(file_uri, 'landing/traffic/'))"
)

CURATE_RAW_LINES_SQL = (
    f"SELECT repo, {day_sql('timestamp')} AS date, max(count) AS count, max(uniques) AS uniques "
    f"FROM ({_RAW_OBSERVATIONS_SQL}) GROUP BY ALL"
)


def curate_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot feed, landing zone and exported series combined into one daily table with each row's source.

    The snapshot and landing observations enter the final aggregate
    unaggregated, so the combination costs one shuffle on (repo, date) beside
    the one that picks the current exported rows.
    """
    from viewlake.operators import series as series_ops
    from viewlake.sources.tables import daily_series, traffic_snapshots

    raw = landing.snapshots(landing.traffic_files_only(snapshot_lines(spark, folder)))
    combined = curate.combine_sources({
        "snapshots": curate.dated_observations(traffic_snapshots(spark, folder)),
        "landing": curate.dated_observations(raw),
        "export": series_ops.current_values(daily_series(spark, folder)),
    })
    return replace_parquet(combined, scratch_dir(spark, "all-feeds"))


CURATE_ALL_FEEDS_SQL = (
    "SELECT repo, date, max(count) AS count, max(uniques) AS uniques, "
    "CASE WHEN count(DISTINCT source) = 1 THEN min(source) ELSE 'several' END AS source FROM ("
    f"SELECT *, 'snapshots' AS source FROM ({DAILY}) UNION ALL "
    f"SELECT *, 'landing' AS source FROM ({CURATE_RAW_LINES_SQL}) UNION ALL "
    f"SELECT repo, date, count, uniques, 'export' AS source FROM ({CURRENT_SERIES})) GROUP BY ALL"
)
