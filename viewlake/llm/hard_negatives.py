"""Mines hard negatives: items of another label that score nearly as high against an anchor as items of its own.

Scores are exact integer inner products. Components become whole numbers, and their matrices
are multiplied modulo several small primes in 32-bit floats, which no partial sum can
overflow. The signed scores follow from the remainders by the Chinese remainder theorem.

Anchors and items meet in blocks: each pair of blocks is one small matrix product, and a task keeps
no more than the best few items per anchor from all blocks that it sees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.storage import bound_batches, stage_table

# A sum of 64 products of remainders up to half a prime stays below 2 ** 24, where 32-bit floats are exact.
PRIMES = (1021, 1019, 1013, 1009, 997)
DEPTH = 64
# Scores times the rows of a block must fit 64 bits.
MAX_SCORE = 2**47
SCALE = 256


def _remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The matrix modulo ``prime``, between minus and plus half of it."""
    return ((matrix + prime // 2) % prime - prime // 2).astype(np.float32)


def _modulo(x: np.ndarray, prime: int) -> None:
    """Replaces whole numbers below 2 ** 52 by their remainders."""
    x -= np.floor(x / prime) * prime


def integer_products(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """All inner products of the rows of two integer matrices, none of them larger than ``bound``, positive or negative.

    Columns that one matrix has and the other lacks count nothing. With ``bound`` up to
    ``MAX_SCORE``, all numbers on the way are whole and exact in 64-bit floats.
    """
    value, modulus, width = np.zeros((len(left), len(right))), 1, min(left.shape[1], right.shape[1])
    for prime in PRIMES:
        a, b = (_remainders(side[:, :width], prime) for side in (left, right))
        # The value so far is right modulo all earlier primes; the next digit makes it right modulo this one too.
        digit = -value
        for k in range(0, width, DEPTH):
            digit += a[:, k : k + DEPTH] @ b[:, k : k + DEPTH].T
        _modulo(digit, prime)
        if modulus > 1:
            digit *= pow(modulus, -1, prime)
            _modulo(digit, prime)
        value += modulus * digit
        modulus *= prime
        if modulus > 2 * bound:
            break
    value[value > modulus // 2] -= modulus
    return value.astype(np.int64)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), sizes.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes one row of each batch: its columns as lists, in order of ``id``, and the largest squared length of a vector."""
    for batch in batches:
        if len(batch):
            batch = pa.Table.from_batches([batch]).sort_by("id").combine_chunks()
            columns = [column.chunk(0) for column in batch.columns]
            squared = (_matrix(batch["vector"].chunk(0)).astype(np.float64) ** 2).sum(axis=1).max()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), column) for column in columns]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([squared])], [*batch.schema.names, "squared"])


def _blocks(rows: DataFrame) -> DataFrame:
    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema)
    return rows.mapInArrow(_pack, f"{lists}, squared double")


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Of candidates (anchor, limit, score, item), one per column, the ``k`` with the highest scores per anchor and limit."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    starts = np.flatnonzero(np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))[: found.shape[1]])
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, place < k]


def _best_matches(anchors: DataFrame, items: DataFrame, match: Callable[[dict, dict], np.ndarray], k: int) -> DataFrame:
    """Applies ``match`` to all pairs of blocks and keeps the ``k`` best candidates per anchor and limit, ranked from 1."""

    def unpack(batch: pa.RecordBatch, row: int, prefix: str) -> dict:
        return {name[len(prefix) :]: batch[name][row].values for name in batch.schema.names if name.startswith(prefix)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = np.zeros((4, 0), dtype=np.int64), []
        for batch in batches:
            for row in range(len(batch)):
                waiting.append(match(unpack(batch, row, "anchor_"), unpack(batch, row, "item_")))
                if sum(found.shape[1] for found in waiting) > max(1 << 16, best.shape[1]):
                    best, waiting = _first(np.concatenate([best, *waiting], axis=1), k), []
        best = _first(np.concatenate([best, *waiting], axis=1), k)
        for i in range(0, best.shape[1], 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in best[:, i : i + (1 << 16)]], ["anchor", "limit", "score", "id"])

    # The stated anchors against all items. With one block of anchors per partition, a task has one part of the items to compare with one block.
    blocks = stage_table(_blocks(anchors), "anchor-blocks")
    dealt = blocks.repartition(max(1, blocks.count()))
    left, right = (side.select(*(F.col(c).alias(f"{name}_{c}") for c in side.columns if c != "squared")) for side, name in ((items, "item"), (dealt, "anchor")))
    found = left.crossJoin(right).mapInArrow(search, "anchor bigint, limit bigint, score bigint, id bigint")
    order = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _relatives(bound: int, k: int) -> Callable[[dict, dict], np.ndarray]:
    """Matches each anchor with its ``k`` best other items of the same label in the block."""

    def match(anchors: dict, items: dict) -> np.ndarray:
        a_label, i_label = anchors["label"].to_numpy(), items["label"].to_numpy()
        a_matrix, i_matrix = _matrix(anchors["vector"]), _matrix(items["vector"])
        a_id, i_id = anchors["id"].to_numpy(), items["id"].to_numpy()
        parts = [np.zeros((4, 0), dtype=np.int64)]
        for label in np.intersect1d(a_label, i_label):
            a, i = np.flatnonzero(a_label == label), np.flatnonzero(i_label == label)
            scores = integer_products(a_matrix[a], i_matrix[i], bound)
            # Items are in order of their ids, so among equal scores the smaller id has the larger key.
            keys = scores * len(i) - np.arange(len(i))
            keys[a_id[a][:, None] == i_id[i]] = np.iinfo(np.int64).min
            best = np.argpartition(keys, len(i) - k, axis=1)[:, -k:] if len(i) > k else np.broadcast_to(np.arange(len(i)), keys.shape)
            row, place = np.nonzero(np.take_along_axis(keys, best, axis=1) > np.iinfo(np.int64).min)
            item = best[row, place]
            parts.append(np.stack([anchors["key"].to_numpy()[a[row]], np.zeros(len(row), dtype=np.int64), scores[row, item], i_id[i[item]]]))
        return np.concatenate(parts, axis=1)

    return match


def _rivals(bound: int, k: int, least_percent: int) -> Callable[[dict, dict], np.ndarray]:
    """Matches each anchor, for each of its limits, with the ``k`` best items of other labels that score between a share of the limit and the limit."""

    def match(anchors: dict, items: dict) -> np.ndarray:
        limits = anchors["limits"]
        limit, owner = limits.flatten().to_numpy(), np.repeat(np.arange(len(limits)), np.diff(limits.offsets.to_numpy()))
        highest, lowest = np.full(len(limits), -bound - 1), np.full(len(limits), bound + 1)
        np.maximum.at(highest, owner, limit)
        np.minimum.at(lowest, owner, limit)
        scores = integer_products(_matrix(anchors["vector"]), _matrix(items["vector"]), bound)
        possible = (scores <= highest[:, None]) & (100 * scores >= least_percent * lowest[:, None])
        possible &= anchors["label"].to_numpy()[:, None] != items["label"].to_numpy()
        row, item = np.nonzero(possible)
        # By anchor, then from the highest score down; equal scores stay in order of their ids.
        place = row * (2 * bound + 2) + bound - scores[row, item]
        order = np.argsort(place, kind="stable")
        row, item, place = row[order], item[order], place[order]
        chosen = np.searchsorted(place, owner * (2 * bound + 2) + bound - limit)[:, None] + np.arange(k)
        which, rank = np.nonzero(chosen < len(row))
        chosen = chosen[which, rank]
        score = scores[row[chosen], item[chosen]]
        fits = (row[chosen] == owner[which]) & (100 * score >= least_percent * limit[which])
        which, chosen = which[fits], chosen[fits]
        return np.stack([anchors["key"].to_numpy()[owner[which]], limit[which], score[fits], items["id"].to_numpy()[item[chosen]]])

    return match


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor, of components times ``SCALE`` rounded down.
    Higher scores come first, then smaller keys (whole numbers). Positives are an anchor's first
    ``n_positives`` other rows of its label; negatives are the first ``n_negatives`` rows of other labels
    with at least ``least_percent`` and at most all of the positive's score.

    Rows without key, label or vector, or with a null, infinite or undefined component, take no part. Shorter
    vectors are filled up with zeros. Each row counts, repeated ones too, but rows with the anchor's own
    key are not its positives, and equal anchors are one. Vectors so long that scores could exceed
    ``MAX_SCORE`` are refused with an error.
    """
    bound_batches(vectors.sparkSession)
    odd = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    usable = vectors.dropna(subset=[key, label, vector]).where(~odd)
    rows = usable.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    items = stage_table(_blocks(rows.drop("is_anchor")), "vector-blocks")
    bound = int(items.agg(F.max("squared")).first()[0] or 0) + 1
    if bound > MAX_SCORE:
        raise ValueError(f"vectors are too long: scores may reach {bound}, and at most {MAX_SCORE} is exact")

    anchors = stage_table(rows.where("is_anchor").drop("is_anchor").distinct().withColumn("key", F.xxhash64("id", "label", "vector")), "anchors")
    relatives = _best_matches(anchors, items, _relatives(bound, n_positives), n_positives)
    positives = stage_table(relatives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = positives.groupBy(F.col("anchor").alias("key")).agg(F.collect_set("positive_score").alias("limits"))
    rivals = _best_matches(anchors.join(limits, "key"), items, _rivals(bound, n_negatives, least_percent), n_negatives)
    negatives = rivals.select("anchor", F.col("limit").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select(F.col("key").alias("anchor"), F.col("id").alias("anchor_id"))
    return positives.join(negatives, ["anchor", "positive_score"]).join(named, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
