"""Byte-level BPE tokens of texts of any length, and their way back to bytes.

Ids travel as binary columns of little-endian unsigned 32-bit integers: compact, and
ready to be written as training data.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import bound_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _tokens(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_tokens(path), special_tokens={})


@lru_cache(maxsize=2)
def _table(path: str) -> list[bytes]:
    """Each rank's token; ranks count from 0 without gaps."""
    tokens = _tokens(path)
    return sorted(tokens, key=tokens.__getitem__)


def encode(text: Column, ranks: str) -> Column:
    """Ids of each whole text, for texts that one task can encode in one go. Null counts as empty."""

    @F.arrow_udf(returnType="binary")
    def encode_batch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for batch in texts:
            yield pa.array([encoding.encode_to_numpy(t or "", disallowed_special=()).astype("<u4").tobytes() for t in batch.to_pylist()], pa.binary())

    return encode_batch.asNondeterministic()(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that the ids stand for, one after another. Null counts as no ids."""

    @F.arrow_udf(returnType="binary")
    def decode_batch(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _table(ranks).__getitem__
        for batch in rows:
            yield pa.array([b"".join(map(token, np.frombuffer(r or b"", "<u4").tolist())) for r in batch.to_pylist()], pa.binary())

    return decode_batch(ids)


def _edges(chunk: Column, overlap: int, step: int) -> Column:
    """Where a chunk's pre-tokens begin within the overlap with the chunk before (``head``) and after (``tail``)."""

    @F.arrow_udf(returnType="struct<head: array<int>, tail: array<int>>")
    def edges(chunks: pa.Array) -> pa.Array:
        pattern = regex.compile(SPLIT_PATTERN)
        rows = []
        for text in chunks.to_pylist():
            # A pre-token that starts with white space after something else starts there whatever came before.
            starts = [m.start() for m in pattern.finditer(text) if m.start() and text[m.start()].isspace() and not text[m.start() - 1].isspace()]
            rows.append({"head": [s for s in starts if s < overlap], "tail": [s - step for s in starts if s >= step]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return edges(chunk)


def cut_points(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For each text (``text_id``, ``text``), the places where it can be cut without changing a pre-token.

    Overlapping chunks are pre-tokenised in parallel; two neighbours are cut at the first
    place in their overlap where both begin a pre-token. Where there is none, as in a very
    long word, they stay together.
    """
    chunks = (
        texts.select("text_id", "text", F.explode(F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / chunk).cast("int"))).alias("n"))
        .select("text_id", "n", F.expr(f"substring(text, n * {chunk} + 1, {chunk + overlap})").alias("chunk"))
        .repartition("text_id", "n")
        .select("text_id", "n", _edges(F.col("chunk"), overlap, chunk).alias("edge"))
    )
    sides = chunks.select(
        "text_id",
        F.inline(
            F.array(
                F.struct(F.col("n").alias("n"), F.col("edge.head").alias("head"), F.lit(None).cast("array<int>").alias("tail")),
                F.struct((F.col("n") + 1).alias("n"), F.lit(None).cast("array<int>").alias("head"), F.col("edge.tail").alias("tail")),
            )
        ),
    )
    return (
        sides.groupBy("text_id", "n")
        .agg(F.array_min(F.array_intersect(F.max("head"), F.max("tail"))).alias("place"))
        .groupBy("text_id")
        .agg(F.array_sort(F.collect_list(F.col("n") * chunk + F.col("place"))).alias("cuts"))
    )


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", output: str = "ids", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Adds the ids of each text as column ``output`` (replacing one of that name).

    Texts up to ``chunk`` characters are encoded where they are. Each different longer text
    is cut where overlapping chunks agree on a pre-token, and its pieces are encoded in
    parallel and joined again. Null and empty texts get no ids; every row is kept.
    """
    bound_batches(docs.sparkSession)
    is_long = F.coalesce(F.char_length(text), F.lit(0)) > chunk
    short = docs.where(~is_long).withColumn(output, encode(F.col(text), ranks))
    long = docs.where(is_long).select(F.struct("*").alias("row"), F.sha2(text, 256).alias("text_id"))
    texts = long.select("text_id", F.col("row")[text].alias("text")).dropDuplicates(["text_id"])
    pieces = (
        texts.join(cut_points(texts, chunk, overlap), "text_id")
        .select("text_id", "text", F.concat(F.array(F.lit(0)), "cuts").alias("begin"), F.concat("cuts", F.array(F.char_length("text"))).alias("end"))
        .select("text_id", "text", F.posexplode(F.arrays_zip("begin", "end")).alias("n", "part"))
        .select("text_id", "n", F.expr("substring(text, part.begin + 1, part.end - part.begin)").alias("piece"))
        .repartition("text_id", "n")
        .select("text_id", "n", encode(F.col("piece"), ranks).alias("ids"))
    )
    joined = pieces.groupBy("text_id").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("n", "ids"))), F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids")
    )
    columns = [F.col("ids").alias(output) if c == output else F.col("row")[c].alias(c) for c in short.columns]
    return short.union(long.join(joined, "text_id").select(*columns))
