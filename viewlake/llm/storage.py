"""Files and intermediate tables in the shared scratch folder.

Tables go through Spark. Raw files, which Spark's writers cannot make, are written by
tasks under a temporary name and then renamed, so a repeated or lost task leaves either
a whole file or none. Local paths (``file:`` included) are opened directly; other
addresses (``s3://``, ``hdfs://``, ``gs://``) go through pyarrow's file systems.
"""

from __future__ import annotations

import mmap
import sys
import tempfile
import uuid
from collections.abc import Callable
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from viewlake.session import scratch_dir


# Text that a Python worker holds at once, beside a text that is longer by itself.
BATCH_BYTES = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Sets the session to hand rows to Python workers in batches of about ``BATCH_BYTES``, whatever the length of a text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared scratch folder and reads it back: later uses do not compute it again."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, write: Callable[[BinaryIO], None]) -> None:
    """Lets ``write`` fill a temporary file and renames it to ``uri`` when complete."""
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(partial, compression=None) as out:
        write(out)
    system.move(partial, path)


def open_file(uri: str) -> BinaryIO:
    system, path = _resolve(uri)
    return system.open_input_stream(path, compression=None)


# From Python 3.13 on, a mapping need not keep its file open, so a worker can map more files than it may have open.
_UNTRACKED = {"trackfd": False} if sys.version_info >= (3, 13) else {}


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file's numbers as a memory-mapped array: pages are read as needed and shared by all workers.

    A file that is not on a mounted folder is first copied to this machine, into a
    nameless file that ends with the mapping.
    """

    def mapped(file: BinaryIO) -> np.ndarray:
        return np.frombuffer(mmap.mmap(file.fileno(), size, access=mmap.ACCESS_READ, **_UNTRACKED), dtype=dtype)

    system, path = _resolve(uri)
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, dtype=dtype)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return mapped(file)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path, compression=None) as source:
        while part := source.read(1 << 22):
            copy.write(part)
        copy.flush()
        return mapped(copy)
