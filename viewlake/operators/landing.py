"""Raw landing-zone lines: cleaning, classification, parsing and file audits.

The landing zone holds JSON Lines files at ``landing/traffic/<repo key>/<day>/views.json``;
copies may sit under ``landing/_staging/``. A line table has one row per text line:
``file_uri, line_no, text, arrived_at``. Everything here is a column expression or a
plain aggregate over that table, so a line is parsed once, on the executors, by
Spark's JSON reader, and no row enters Python.

A line is usable when, after dropping a leading byte-order mark and surrounding
white space, it is one complete JSON object. Validity is tested by parsing the
line wrapped in ``[...]`` as an array: the wrapper makes the parser see anything
after the first value, so a truncated or trailing-garbage line fails.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAFFIC_PREFIX = "landing/traffic/"
STAGING_PREFIX = "landing/_staging/"

# Strict JSON: no single-quoted strings (the reader's default allows them).
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The raw record with every scalar read as text, so numbers written as strings or
# with a fraction survive parsing and are converted by :func:`as_integer`.
RAW_ELEMENT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("count", T.StringType()),
        T.StructField("uniques", T.StringType()),
    ]
)
RAW_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("utcisonow", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField(
            "stats",
            T.StructType(
                [
                    T.StructField("count", T.StringType()),
                    T.StructField("uniques", T.StringType()),
                    T.StructField("views", T.ArrayType(RAW_ELEMENT)),
                ]
            ),
        ),
    ]
)

# An integer, optionally written with a zero fraction (12, -1, 12.0).
INTEGER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE]\+?[0-9]+)?\z"

PLAIN_INTEGER = r"^-?[0-9]{1,18}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Python's str.strip() removes: ASCII white space and the Unicode
# space separators, line and paragraph separators.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BOM = "\ufeff"


def clean_text(text: str | Column = "text") -> Column:
    """The line without a leading byte-order mark and surrounding white space."""
    t = _col(text)
    no_bom = F.when(t.startswith(BOM), F.substr(t, F.lit(2))).otherwise(t)
    return F.trim(no_bom, F.lit(WHITE_SPACE))


def is_json_value(clean: Column) -> Column:
    """True when the text is exactly one complete JSON value (slower; converts the value to text)."""
    wrapped = F.from_json(F.concat(F.lit("["), clean, F.lit("]")), T.ArrayType(T.StringType()), JSON_OPTIONS)
    member = _as_member(clean, T.StringType())
    return F.coalesce((F.size(wrapped) == 1) & (member.isNotNull() | (clean == "null")), F.lit(False))


def _as_member(clean: Column, kind: T.DataType) -> Column:
    """The text read as the only member of an object: a stray closing bracket, which ends an array early, breaks it."""
    return F.from_json(F.concat(F.lit('{"v":'), clean, F.lit("}")), T.StructType([T.StructField("v", kind)]), JSON_OPTIONS)["v"]


def is_json_object(clean: Column) -> Column:
    """True when the text is exactly one complete JSON object.

    Parsing into an array of empty structs makes the parser check the syntax
    of the whole line and skip every member without converting it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), clean, F.lit("]")), T.ArrayType(T.StructType([])), JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 1) & wrapped[0].isNotNull() & _as_member(clean, T.StructType([])).isNotNull(), F.lit(False))


def line_reason(text: str | Column = "text") -> Column:
    """Why a line is unusable: 'blank', 'malformed' or 'not_object'; null for a usable line.

    The slower test that tells a non-object value from malformed text runs
    only for lines that are not an object.
    """
    c = clean_text(text)
    return (
        F.when(c == "", F.lit("blank"))
        .when(is_json_object(c), F.lit(None).cast("string"))
        .when(is_json_value(c), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def parse_record(clean: Column) -> Column:
    """The raw record struct of a usable line, scalars as text."""
    return F.from_json(clean, RAW_RECORD, JSON_OPTIONS)


def as_integer(text: str | Column) -> Column:
    """A number or quoted number that is an integer (a zero fraction allowed); otherwise null."""
    t = _col(text)
    number = F.when(t.rlike(INTEGER_TEXT), t.try_cast("decimal(38,10)"))
    # Nearly all numbers are plain digits, which need no decimal arithmetic.
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint")).otherwise(F.when(number == F.floor(number), number.try_cast("bigint")))


def classified(lines: DataFrame) -> DataFrame:
    """The line table plus ``reason`` (null when usable) and ``clean`` text."""
    return lines.withColumn("clean", clean_text("text")).withColumn("reason", line_reason("text"))


def usable_records(lines: DataFrame, keep: tuple[str, ...] = ("file_uri", "line_no")) -> DataFrame:
    """Usable lines parsed into ``rec`` (see :data:`RAW_RECORD`) and its ``views``, with the ``keep`` columns.

    One element that is no object makes the parser give up the whole array. Only
    then are the elements read one by one, and the odd one has null fields.
    """
    c = classified(lines)
    parsed = c.where(F.col("reason").isNull()).select(*keep, "clean", parse_record(F.col("clean")).alias("rec"))
    texts = F.from_json("clean", "stats struct<views: array<string>>", JSON_OPTIONS)["stats"]["views"]
    one_by_one = F.transform(texts, lambda e: F.from_json(e, RAW_ELEMENT, JSON_OPTIONS))
    return parsed.select(*keep, "rec", F.coalesce("rec.stats.views", one_by_one).alias("views"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """One flat snapshot row per usable line, keeping its file and line position."""
    recs = usable_records(lines)
    return recs.select(
        "file_uri",
        "line_no",
        F.col("rec.timestamp").alias("timestamp"),
        F.col("rec.utcisonow").alias("utcisonow"),
        F.col("rec.repo").alias("repo"),
        F.col("rec.path").alias("path"),
        as_integer("rec.stats.count").alias("stats_count"),
        as_integer("rec.stats.uniques").alias("stats_uniques"),
        F.array_size("views").cast("bigint").alias("views_len"),
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Unusable lines with the reason and the length of the original text."""
    return (
        lines.withColumn("reason", line_reason("text"))
        .where(F.col("reason").isNotNull())
        .select("file_uri", "line_no", "reason", F.length("text").cast("bigint").alias("text_length"))
    )


def traffic_files_only(lines: DataFrame) -> DataFrame:
    """Lines of files under ``landing/traffic/``; staged copies are left out."""
    return lines.where(F.col("file_uri").startswith(TRAFFIC_PREFIX))


def snapshots(lines: DataFrame) -> DataFrame:
    """Usable lines as snapshots in the collector's layout, measures converted to integers.

    The result has the columns of :data:`viewlake.schemas.SNAPSHOT`, so every
    snapshot operator applies to it.
    """
    recs = usable_records(lines, keep=())
    views = F.transform(
        "views",
        lambda x: F.when(
            x.isNotNull(),
            F.struct(
                x["timestamp"].alias("timestamp"),
                as_integer(x["count"]).alias("count"),
                as_integer(x["uniques"]).alias("uniques"),
            ),
        ),
    )
    stats = F.when(
        F.col("rec.stats").isNotNull(),
        F.struct(
            as_integer("rec.stats.count").alias("count"),
            as_integer("rec.stats.uniques").alias("uniques"),
            views.alias("views"),
        ),
    )
    return recs.select(
        F.col("rec.timestamp").alias("timestamp"),
        F.col("rec.utcisonow").alias("utcisonow"),
        F.col("rec.repo").alias("repo"),
        F.col("rec.path").alias("path"),
        stats.alias("stats"),
    )


def _segments(uri: Column) -> Column:
    return F.split(uri, "/")


def folder_segments(uri: str | Column = "file_uri") -> Column:
    """The '/'-separated parts of a file path without the file name."""
    parts = _segments(_col(uri))
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def capture_day_of_path(uri: str | Column = "file_uri") -> Column:
    """The folder just before the file name read as ``yyyy-MM-dd``; null if invalid."""
    parts = _segments(_col(uri))
    seg = F.try_element_at(parts, F.lit(-2))
    return F.when(seg.rlike(r"^\d{4}-\d{2}-\d{2}\z"), seg.try_cast("date"))


def is_staged(uri: str | Column = "file_uri") -> Column:
    return _col(uri).startswith(STAGING_PREFIX)


def hidden_segment(uri: str | Column = "file_uri") -> Column:
    """The first folder segment beginning with '.' or '_', or null."""
    hidden = F.filter(folder_segments(uri), lambda s: s.startswith(".") | s.startswith("_"))
    return F.try_element_at(hidden, F.lit(1))


def hidden_path_files(lines: DataFrame) -> DataFrame:
    """Files a default file scan skips: a folder in the path begins with '.' or '_'."""
    files = lines.groupBy("file_uri").agg(F.count(F.lit(1)).alias("lines"))
    return files.select(
        "file_uri", hidden_segment("file_uri").alias("segment"), is_staged("file_uri").alias("staged"), "lines"
    ).where(F.col("segment").isNotNull())


def late_files(lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Traffic files that arrived ``min_days`` or more days after the capture day in their path."""
    from viewlake.functions.dates import utc_date

    files = (
        traffic_files_only(lines)
        .groupBy("file_uri")
        .agg(F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"))
        .withColumn("capture_day", capture_day_of_path("file_uri"))
        .withColumn("days_late", F.datediff(utc_date("arrived_at"), F.col("capture_day")).cast("bigint"))
    )
    return files.where(F.col("days_late") >= min_days).select(
        "file_uri", "capture_day", "arrived_at", "days_late", "lines"
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: staged flag, capture day, line counts by outcome, distinct repos and arrival."""
    c = classified(lines).withColumn(
        "repo", F.when(F.col("reason").isNull(), parse_record(F.col("clean"))["repo"])
    )
    agg = c.groupBy("file_uri").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("reason").isin("malformed", "not_object"), 1)).alias("malformed"),
        F.count_distinct("repo").alias("repos"),
        F.max("arrived_at").alias("arrived_at"),
    )
    return agg.select(
        "file_uri",
        is_staged("file_uri").alias("staged"),
        capture_day_of_path("file_uri").alias("capture_day"),
        "lines",
        "blank",
        "malformed",
        (F.col("lines") - F.col("blank") - F.col("malformed")).alias("usable"),
        F.col("repos").cast("bigint").alias("repos"),
        "arrived_at",
    )


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.ArrayType):
        return "array"
    if isinstance(dt, T.LongType):
        return "bigint"
    # A number written with a fraction, or too large for a bigint, is a decimal or a double.
    if isinstance(dt, (T.DoubleType, T.DecimalType)):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def _present(value: Column, steps: tuple[str, ...]) -> Column:
    """True when the variant ``value`` holds a non-null value at ``steps`` (names, and '[]' for any element)."""
    if not steps:
        return value.isNotNull() & ~F.is_variant_null(value)
    head, rest = steps[0], steps[1:]
    if head == "[]":
        below = F.exists(value.cast("array<variant>"), lambda x: _present(x, rest))
    else:
        below = _present(F.try_element_at(value.cast("map<string, variant>"), F.lit(head)), rest)
    return F.coalesce(below, F.lit(False))


def _field_tests(dt: T.DataType, path: str, steps: tuple[str, ...], out: list) -> None:
    """Appends (path, type name, steps) for a field and every path below it."""
    out.append((path, _type_name(dt), steps))
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            _field_tests(f.dataType, f"{path}.{f.name}", steps + (f.name,), out)
    elif isinstance(dt, T.ArrayType):
        _field_tests(dt.elementType, f"{path}[]", steps + ("[]",), out)


def _struct_of_variants(schema: str) -> T.StructType:
    """The type that Spark reports for variants, which calls a struct an object. Quoted names stay as they are."""
    return T.DataType.fromDDL(re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], schema))


def inferred_fields(lines: DataFrame) -> DataFrame:
    """The schema merged over all usable lines, one row per field path, with the number of records that hold a value there.

    Lines become variants, whose schemas Spark merges map-side: integers mixed with
    fractions give double, any other mix gives string, and so do fields that are only null.
    Names are told apart by case. A second aggregate counts, per path, the records with a non-null
    value there (below an array: in some element). Only the merged schema and one row of
    counts reach the driver. Of a name that an object repeats, the last value counts.
    """
    spark = lines.sparkSession
    repeated_names = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(repeated_names)
    spark.conf.set(repeated_names, "true")
    try:
        records = classified(lines).where(F.col("reason").isNull()).select(F.parse_json("clean").alias("record"))
        schema = records.agg(F.schema_of_variant_agg("record")).first()[0]
        tests: list = []
        if schema.startswith("OBJECT"):
            for f in _struct_of_variants(schema).fields:
                _field_tests(f.dataType, f.name, (f.name,), tests)
        counts = records.agg(*[F.count(F.when(_present(F.col("record"), steps), 1)).alias(f"c{i}") for i, (_, _, steps) in enumerate(tests)]).first() if tests else ()
    finally:
        spark.conf.set(repeated_names, before)
    return spark.createDataFrame([(path, kind, n) for (path, kind, _), n in zip(tests, counts)], "field string, type string, present bigint")
