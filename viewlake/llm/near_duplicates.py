"""Groups texts that are nearly the same: at least 0.8 of their five-word shingles in common.

Signatures come from DartMinHash: every shingle throws darts, at times and onto coordinates
that depend only on the shingle, as many as its weight asks for; each coordinate of the
signature keeps the earliest dart. The work grows with the text plus the size of the
signature, not with their product. Texts that agree on all coordinates of a band are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.llm.storage import bound_batches, stage_table
from viewlake.llm.text_arrays import mix, row_blocks, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share a band with a chance of 0.9999, of similarity 0.4 with one of 0.12.
BANDS, BAND_SIZE = 30, 6

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, and the number of the text each belongs to. A shorter text is one shingle."""
    words, per_text = word_hashes(*text_bytes(texts))
    owner = np.repeat(np.arange(len(per_text)), per_text)
    end = np.cumsum(per_text)[owner]
    place = np.arange(len(words))
    starts = (place + SHINGLE_WORDS <= end) | (place == end - per_text[owner])
    place, owner, end = place[starts], owner[starts], end[starts]
    value = np.zeros(len(place), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        there = place + i < end
        value[there] = mix(value[there] + words[place[there] + i] * _STEP)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[: len(value)]
    return value[new], owner[new]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one row each: equal coordinates are as likely as the sets are similar.

    ``owner`` tells the set of each element. Sets of no weight get rows of all ones. Ties
    between darts do not matter: the same darts tie in every set.
    """
    best = np.full(sets * size, _NONE, dtype=np.uint64)
    total = np.bincount(owner, weights, minlength=sets)
    # So many darts leave a coordinate empty in about one set of eight; those sets get twice the time.
    time = np.divide(size * np.log(size) + 2 * size, total, out=np.zeros(sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        mine = open_sets[owner]
        # A weight beyond one is a pile of unit layers, the last one partly filled.
        layers = np.ceil(weights[mine]).astype(np.int64)
        layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
        filled = np.repeat(weights[mine], layers) - layer
        state = mix(np.repeat(elements[mine], layers) + layer.astype(np.uint64) * _STEP)
        whose = np.repeat(owner[mine], layers)
        arrival = np.zeros(len(state))
        while len(state):
            state = mix(state + _STEP)
            arrival = arrival - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            soon = arrival <= time[whose]
            state, arrival, whose, filled = state[soon], arrival[soon], whose[soon], filled[soon]
            dart = mix(state ^ _STEP)
            hit = (dart & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 < filled
            coordinate = ((dart >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            name = arrival.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mix(dart) >> np.uint64(32)
            np.minimum.at(best, (whose * size + coordinate)[hit], name[hit])
        open_sets &= (best.reshape(sets, size) == _NONE).any(axis=1)
        time[open_sets] *= 2
    return best.reshape(sets, size)


def _bands(text: Column) -> Column:
    @F.arrow_udf(returnType="array<bigint>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.list_(pa.int64()))]
            for texts in row_blocks(batch):
                elements, owner = shingles(texts)
                darts = dart_signatures(elements, np.ones(len(elements)), owner, len(texts), BANDS * BAND_SIZE).reshape(-1, BANDS, BAND_SIZE)
                value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), darts.shape[:2])
                for i in range(BAND_SIZE):
                    value = mix(value * _STEP + darts[:, :, i])
                filled = np.bincount(owner, minlength=len(texts)) > 0
                offsets = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[filled].ravel().view(np.int64))))
            yield pa.concat_arrays(parts)

    return bands.asNondeterministic()(text)


@F.arrow_udf(returnType=T.ArrayType(T.LongType()))
def _shingle_set(batch: pa.Array) -> pa.Array:
    sets = [pa.array([], pa.list_(pa.int64()))]
    for texts in row_blocks(batch):
        elements, owner = shingles(texts)
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        sets.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(elements.view(np.int64))))
    return pa.concat_arrays(sets)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id (``label``) that each ``id`` of the links (``a``, ``b``) is connected to.

    Labels spread to neighbours and then jump to their own label's label, so long chains take few rounds.
    """
    edges = stage_table(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")).select("id", F.least("id", "label").alias("label"))
    while True:
        labels = stage_table(labels.select("id", "label"), "labels")
        near = edges.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        spread = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        jumped = spread.join(labels.select(F.col("id").alias("to"), F.col("label").alias("far")), "to")
        following = stage_table(jumped.select("id", "old", F.least("to", "far").alias("label")), "labels")
        if not following.where("label != old").limit(1).count():
            return labels
        labels = following


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (``a``, ``b``) with its number of common shingles (``both``) and whether the texts are ``similar``."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    counted = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("both"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return counted.select("a", "b", "both", (F.col("both") >= _needed(F.col("sizes"))).alias("similar"))


def _needed(sizes: Column) -> Column:
    """How many shingles two texts with ``sizes`` shingles together must have in common to be similar."""
    return SIMILARITY / (1 + SIMILARITY) * sizes - 1e-6


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return _compared(pairs, sets).where("similar").select("a", "b")


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The bands that hold texts of several classes, with their members and the class of each."""
    placed = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("band")
    return stage_table(placed.join(mixed, "band"), "undecided-bands")


def _with_familiarity(undecided: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds how many shingles each text has (``size``), and how many of them any other undecided text has (``known``).

    A text similar to another shares at least ``SIMILARITY`` / (1 + ``SIMILARITY``) of both sizes with it.
    Members that know fewer of their shingles from others than that, for the smallest text in
    the band, resemble none and are left out.
    """
    own = sets.join(undecided.select("id").distinct(), "id", "left_semi")
    single = own.select("id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    known = single.join(common, "shingle").groupBy("id").agg(F.count("*").alias("known"))
    rows = undecided.join(own.select("id", F.size("shingles").alias("size")).join(known, "id"), "id")
    smallest = rows.groupBy("band").agg(F.min("size").alias("least"))
    other = F.greatest(F.col("least"), SIMILARITY * F.col("size"))
    return rows.join(smallest, "band").where(F.col("known") >= _needed(F.col("size") + other)).select("band", "id", "label", "size", "known")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key and ``class_id``, the smallest key of the texts it is connected to.

    Texts are linked if they are equal or at least ``SIMILARITY`` of their shingles are common;
    classes are what links connect. Null and wordless texts resemble nothing and form
    classes of their own. Texts are known by 64-bit hashes.

    Within a band, all texts are first compared with one of them, and where several classes
    remain, with the one that has the fewest shingles of its own, such as the original of many
    edited copies. Only members of classes that remain even then are compared with each
    other. So a large group never gives all its pairs, and yet no link is lost.
    """
    bound_batches(docs.sparkSession)
    has_words = F.col(text).rlike(r"[^\x20\x09-\x0D]")
    rows = docs.select(F.col(key).alias("key"), F.when(has_words, F.xxhash64(text)).alias("id"), F.col(text).alias("text"))
    texts = rows.where("id is not null").select("id", "text")
    signed = texts.select("id", _bands(F.col("text")).alias("bands")).dropDuplicates(["id"])
    buckets = stage_table(signed.select("id", F.explode("bands").alias("band")), "bands")
    shared = buckets.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a != z").select("band", "a")
    members = stage_table(buckets.join(shared, "band"), "shared-bands")
    involved = members.select("id").distinct()
    sets = stage_table(texts.join(involved, "id", "left_semi").dropDuplicates(["id"]).select("id", _shingle_set("text").alias("shingles")), "shingles")
    links = stage_table(_similar(members.where("id != a").select("a", F.col("id").alias("b")).distinct(), sets), "similar")

    familiar = stage_table(_with_familiarity(_undecided(members.select("band", "id"), connected(links)), sets), "familiar")
    centres = familiar.groupBy("band").agg(F.max_by(F.struct("id", "label"), F.struct(F.col("known") / F.col("size"), "id")).alias("centre"))
    spokes = familiar.join(centres, "band").select("band", F.col("centre.id").alias("a"), F.col("id").alias("b"), "size", "known")
    compared = stage_table(_compared(spokes.select("a", "b").distinct(), sets), "compared")
    links = stage_table(links.union(compared.where("similar and a != b").select("a", "b")), "similar")

    # Two texts share no more of the centre than either has of it, and no more beyond it than others know of either.
    described = spokes.join(compared, ["a", "b"]).select("band", F.col("b").alias("id"), F.struct("size", F.col("both").alias("inside"), (F.col("known") - F.col("both")).alias("beyond")).alias("of"))
    rest = _undecided(described, connected(links))
    other = rest.select("band", F.col("id").alias("b"), F.col("label").alias("b_label"), F.col("of").alias("b_of"))
    most = F.least("of.inside", "b_of.inside") + F.least("of.beyond", "b_of.beyond")
    possible = (F.col("label") < F.col("b_label")) & (most >= _needed(F.col("of.size") + F.col("b_of.size")))
    pairs = rest.withColumnRenamed("id", "a").join(other, ["band"]).where(possible).select("a", "b").distinct()
    labels = connected(links.union(_similar(pairs, sets)))

    smallest = rows.where("id is not null").groupBy("id").agg(F.min("key").alias("key"))
    labelled = smallest.join(labels, "id", "left").select("id", "key", F.coalesce("label", "id").alias("label"))
    classes = labelled.groupBy("label").agg(F.min("key").alias("class_id"))
    of_text = labelled.join(classes, "label").select("id", "class_id")
    return rows.select("key", "id").join(of_text, "id", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest key of their class, so that one text of each class stays.

    A null key is smaller than any other. Of rows equal in key and text one stays; wordless
    texts all stay.
    """
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("row_id"))
    has_words = F.coalesce(F.col("row")[text].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = row.where(has_words).select(F.struct(F.col("row")[key].alias("key"), "row_id").alias("key"), F.col("row")[text].alias("text"))
    chosen = near_duplicate_classes(keyed, "key", "text").select(F.col("class_id.row_id").alias("row_id")).distinct()
    with_words = row.where(has_words).join(chosen, "row_id", "left_semi").dropDuplicates(["row_id"])
    kept = with_words.select("row").union(row.where(~has_words).select("row"))
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))
