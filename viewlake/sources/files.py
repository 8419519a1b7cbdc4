"""JSON Lines trees in, Parquet and JSON Lines out.

Scans read every file below a location at any depth with a declared schema, so
there is no inference pass. Sinks never let a failure cost the previous output: a table is
written beside the target and takes its place by renaming, once complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.functions.dates import capture_day
from viewlake.schemas import SNAPSHOT


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Lets Spark list a tree in four tasks per core.

    By default every folder has a task of its own, up to 10000, which takes far longer to start than to list a folder.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def scan_json_recursive(
    spark: SparkSession, uri: str, schema: T.StructType = SNAPSHOT, mode: str = "PERMISSIVE", hidden_levels: int | None = None
) -> DataFrame:
    """All JSON Lines files below ``uri``, at any depth, as one table.

    A malformed line becomes a row of nulls in the default permissive mode;
    ``mode="FAILFAST"`` raises instead. See :func:`tree_pattern` for folders whose
    names begin with '.' or '_'. What :func:`write_json_by_repo` wrote has none, so
    ``hidden_levels=0`` reads it without a search for them.
    """
    levels = HIDDEN_LEVELS if hidden_levels is None else hidden_levels
    reader = spark.read.schema(schema).option("mode", mode).option("recursiveFileLookup", "true")
    with listing_in_few_tasks(spark):
        return without_spark_files(reader.json(tree_pattern(uri, levels)))


# How far below the input a folder may lie whose name begins with '.' or '_': repo keys have up to three parts.
HIDDEN_LEVELS = 3


def tree_pattern(uri: str, levels: int = HIDDEN_LEVELS) -> str:
    """A pattern with which Spark, reading recursively, finds every file below ``uri``.

    Spark's listing skips folders whose names begin with '.' or '_', such as that of the repo
    ``org/.github``, unless a pattern names them. This one names what such folders hold, up to
    ``levels`` below ``uri``, beside ``uri`` itself. Only the folders above the last level are
    listed for it; Spark lists all that lies deeper, in parallel, and streams do so for each batch.
    """
    if not levels:
        return uri
    hidden = ("/*" * level + "/[._]*/[!._]*" for level in range(levels))
    return f"{uri.rstrip('/')}{{,{','.join(hidden)}}}"


def without_spark_files(files: DataFrame) -> DataFrame:
    """Leaves out files in the folders that Spark's writers and streams keep for themselves."""
    return files.where(~F.col("_metadata.file_path").rlike("/(_temporary|_spark_metadata)/"))


def scan_json_file(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT) -> DataFrame:
    """One JSON Lines file."""
    return spark.read.schema(schema).json(path)


def scan_json_inferred(spark: SparkSession, uri: str) -> DataFrame:
    """The same scan with the schema inferred and merged over all records (one more pass)."""
    with listing_in_few_tasks(spark):
        return without_spark_files(spark.read.option("recursiveFileLookup", "true").json(tree_pattern(uri)))


def scan_json_glob(spark: SparkSession, pattern: str, schema: T.StructType = SNAPSHOT) -> DataFrame:
    """JSON Lines files matching a glob; folders beginning with '.' or '_' are matched too."""
    return spark.read.schema(schema).json(pattern)


def _jvm_fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _jvm_fs(spark, uri)
    return bool(fs.exists(path))


def _qualified(spark: SparkSession, uri: str) -> str:
    fs, path = _jvm_fs(spark, uri)
    return str(fs.makeQualified(path).toString()).rstrip("/")


def check_disjoint(spark: SparkSession, input_uri: str, output_uri: str) -> None:
    """Refuses an output inside the input, or the reverse."""
    a = _qualified(spark, input_uri) + "/"
    b = _qualified(spark, output_uri) + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"input {input_uri} and output {output_uri} must not contain one another")


def remove_own_folder(spark: SparkSession, uri: str) -> None:
    """Deletes a scratch folder this library created in the same run."""
    fs, path = _jvm_fs(spark, uri)
    if fs.exists(path):
        fs.delete(path, True)


def restore_table(spark: SparkSession, uri: str) -> bool:
    """Whether there is a table at ``uri``, after putting back the one that an interrupted replacement had set aside."""
    fs, path = _jvm_fs(spark, uri.rstrip("/"))
    return bool(fs.exists(path) or (fs.exists(path.suffix(".previous")) and fs.rename(path.suffix(".previous"), path)))


def replace_parquet(df: DataFrame, uri: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the table at ``uri`` with ``df`` and returns the published table.

    The new table is written beside the target. When it is complete, the old one is renamed to
    ``<uri>.previous`` and the new one takes its place, so a failure at any moment leaves a
    complete table (see :func:`restore_table`). The copy that an earlier replacement left under
    that name is what the new table is written over, so there is never more than one.
    """
    spark, uri = df.sparkSession, uri.rstrip("/")
    fs, target = _jvm_fs(spark, uri)
    replaced = restore_table(spark, uri)
    previous, following = target.suffix(".previous"), target.suffix(f".next-{uuid.uuid4().hex}")
    # Under a name of its own, the old copy is out of reach of another run.
    reused = fs.exists(previous)
    if reused and not fs.rename(previous, following):
        raise OSError(f"cannot take over the earlier copy of {uri}")
    try:
        df.write.mode("overwrite").parquet(following.toString(), partitionBy=partition_by)
    except Exception:
        if reused:
            fs.rename(following, previous)
        else:
            remove_own_folder(spark, following.toString())
        raise
    if replaced and not fs.rename(target, previous):
        raise OSError(f"cannot set aside the table at {uri}")
    if not fs.rename(following, target):
        raise OSError(f"cannot publish the table at {uri}")
    spark.catalog.refreshByPath(uri)
    return spark.read.schema(df.schema).parquet(uri)


def write_json_by_repo(df: DataFrame, uri: str, folder_column: str = "repo_key", grouped: bool = False) -> None:
    """JSON Lines, one folder per repo, replacing only the folders present in ``df``.

    The folder column is ``repo`` after an equals sign, which keeps an empty key apart from a null one; Spark escapes it in the folder
    name, so keys with '/', spaces, non-ASCII letters or a leading '.' or '_'
    still land in a folder named ``repo_key=...`` that a recursive scan reads.
    The records keep ``repo`` themselves. The rebalance hint groups rows by
    folder and lets adaptive execution split a hot repo over several tasks. With
    ``grouped``, the rows of each repo already lie in one task and are written from there.
    """
    keyed = df.withColumn(folder_column, F.concat(F.lit("="), F.col("repo")))
    (
        (keyed if grouped else keyed.hint("rebalance", folder_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(folder_column)
        .json(uri)
    )


def write_json_by_month(snapshots: DataFrame, uri: str) -> None:
    """Snapshot records as JSON Lines at a new location, in one folder per month of capture.

    Rows are written from where they lie, so the number of files follows the size of the feed and not the number of its repos.
    """
    month = F.date_format(capture_day("utcisonow", "timestamp"), "yyyy-MM")
    snapshots.withColumn("month", month).write.mode("errorifexists").partitionBy("month").json(uri)
