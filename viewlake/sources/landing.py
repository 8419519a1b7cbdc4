"""The raw landing zone as files: JSON Lines below ``<root>/landing/``.

Spark's file listing skips every folder whose name begins with '.' or '_', even
with recursive lookup, so a repo called ``owner/.github`` would vanish silently.
The reader therefore names the tree with a glob: folders matched by a glob are
listed whatever their names. Each file is read whole (a file holds one repo's
captures of one day, so it is small) and split into numbered lines; the file's
modification time stands for its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The file stream source ignores files whose modification time is older than
# this, measured from the newest file seen; late files must never be ignored.
MAX_FILE_AGE = "36500d"


def traffic_glob(root: str, area: str = "landing/traffic") -> str:
    """A glob naming every repo folder ``<root>/<area>/<owner>/<name>``, hidden-looking ones too.

    The reader lists each matched folder recursively, so keys with a third
    segment and the day folders below are found as well.
    """
    return f"{root.rstrip('/')}/{area}/*/*"


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Whole-file rows (``value``, ``file_path``, ``arrived_at``) split into the line table.

    ``file_uri`` is the path relative to ``root``; ``line_no`` counts from 1.
    A final newline does not start another line.
    """
    root_path = _root_path(files.sparkSession, root) + "/"
    start = F.instr("file_path", F.lit(root_path)) + F.lit(len(root_path))
    parts = files.select(
        F.substring("file_path", start, F.length("file_path")).alias("file_uri"),
        F.split("value", "\n", -1).alias("parts"),
        "arrived_at",
    )
    lines = parts.select("file_uri", "arrived_at", F.size("parts").alias("n"), F.posexplode("parts").alias("pos", "text"))
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("text") == "")
    return lines.where(~last_empty).select(
        "file_uri", (F.col("pos") + 1).cast("bigint").alias("line_no"), "text", "arrived_at"
    )


def _root_path(spark: SparkSession, root: str) -> str:
    """The path part of ``root`` as the file system qualifies it, without a trailing '/'."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toUri().getPath()).rstrip("/")


def read_landing_files(spark: SparkSession, root: str, area: str = "landing/traffic") -> DataFrame:
    """The line table of every landing file below ``<root>/<area>``, hidden-looking folders included."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(traffic_glob(root, area), wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("arrived_at"))
    )
    return lines_of_files(files, root)


def stream_landing_files(spark: SparkSession, root: str, area: str = "landing/traffic", max_files_per_trigger: int | None = None) -> DataFrame:
    """The same line table as a stream: each new file is read once, whole.

    The file source remembers the files it has seen in the query's checkpoint,
    so a restart continues where it stopped. Files must arrive by being
    written once (or moved in), not rewritten in place.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(traffic_glob(root, area)).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("arrived_at")
    )
    return lines_of_files(files, root)
