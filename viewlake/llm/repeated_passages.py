"""Removes passages that occur elsewhere in the collection, byte for byte, however texts are cut.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.

Suffixes of the whole collection cannot be sorted in one place, so windows of ``length``
bytes are first dealt out: each belongs to the smallest hash of a short gram within it, and
equal windows thus meet in the same group. Neighbouring windows of one group travel as one
string. Where a group holds more than one occurrence, its strings are put into a suffix
array in two stages (suffixes smaller than their successors are sorted, all others follow
from a scan of the buckets), and neighbours in the array with a common prefix of ``length``
bytes are repeats. Equal strings are sorted once, as an entry that stands for all of them and so
shares its whole length with another.

A short passage that many texts continue in different ways makes a group that no task could
hold. The windows of such a group are dealt out again, each by a hash of all its bytes, and
counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.llm.storage import bound_batches, stage_table
from viewlake.llm.text_arrays import mix, text_bytes

LENGTH = 400
GRAM = 32
BLOCK = 1 << 20
PLACE_BITS = np.uint64(21)
PLACE = np.uint64((1 << 21) - 1)
# Bytes of strings that are sorted together, beside the last group, which is not cut.
SORT_BYTES = 1 << 19
# Groups whose different strings have more bytes than this are not sorted; their windows are counted one by one.
GROUP_BYTES = 1 << 21

_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_BASE = 0x9E3779B97F4A7C15

WINDOWS = "text_id bigint, start int, bytes int, gram bigint, string bigint"
# ``window`` is the hash of a window still to be counted, which occurs ``n`` times here; null for a known repeat.
REPEATS = "gram bigint, string bigint, bytes int, first int, last int, window bigint, n bigint"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base % 2**64, dtype=np.uint64)), dtype=np.uint64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


class _Strings:
    """Cuts texts into strings of neighbouring windows that share their smallest gram."""

    def __init__(self, length: int):
        self.length, self.gram = length, min(GRAM, length)
        self.up, self.down = _powers(_BASE, BLOCK + length), _powers(pow(_BASE, -1, 2**64), BLOCK + length)

    def _grams(self, block: np.ndarray) -> np.ndarray:
        """A hash of the ``gram`` bytes from each place on, by doubling the span."""
        hashes, span = _BYTE_VALUE[block], 1
        while span < self.gram:
            step = min(span, self.gram - span)
            hashes = mix(hashes[:-step] * np.uint64(2 * span + 1) + hashes[step:])
            span += step
        return hashes

    def _contents(self, block: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each ``first`` to its ``end``, wherever they lie."""
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUE[block] * self.up[: len(block)], dtype=np.uint64))
        return mix((sums[end] - sums[first]) * self.down[first])

    def windows(self, strings: list[bytes]) -> tuple[np.ndarray, ...]:
        """Number of the string, start in the string and content hash of each window; the strings have ``BLOCK`` bytes at most."""
        counts = np.array([len(s) - self.length + 1 for s in strings])
        number = np.repeat(np.arange(len(strings)), counts)
        start = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = start + np.repeat(np.cumsum([0, *map(len, strings[:-1])]), counts)
        return number, start, self._contents(np.frombuffer(b"".join(strings), dtype=np.uint8), first, first + self.length)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Number of the text, start in the text, bytes, gram and content hash of each string."""
        for begin in range(0, max(0, len(data) - self.length + 1), BLOCK):
            block = data[begin : begin + BLOCK + self.length - 1]
            grams = self._grams(block)
            packed = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
            owner = (_smallest(packed, self.length - self.gram + 1) & PLACE).astype(np.int64)
            # Windows that would run beyond the end of their text do not exist.
            outside = np.zeros(len(owner) + 1, dtype=np.int32)
            np.add.at(outside, np.clip(np.maximum(offsets[:-1], offsets[1:] - self.length + 1) - begin, 0, len(owner)), 1)
            np.add.at(outside, np.clip(offsets[1:] - begin, 0, len(owner)), -1)
            owner[np.cumsum(outside[:-1]) > 0] = -1
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            last = np.append(first[1:], len(owner)) - 1
            real = owner[first] >= 0
            first, last = first[real], last[real]
            end = last + self.length
            content = self._contents(block, first, end)
            text = np.searchsorted(offsets, first + begin, side="right") - 1
            yield text, first + begin - offsets[text], end - first, grams[owner[first]], content


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    padded = np.append(text, np.zeros(7, dtype=np.uint8))
    value = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | padded[i : i + len(text)]
    return value


def _sorted_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes that follow: all by their first eight, then those that tie by the rest."""
    first = _eight_bytes(text)[places]
    order = np.argsort(first, kind="stable")
    first, places = first[order], places[order]
    cuts = np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), len(places))
    tied = np.flatnonzero(np.diff(cuts) > 1)
    data, result = text.tobytes(), places.tolist()
    for a, b in zip(cuts[tied].tolist(), cuts[tied + 1].tolist(), strict=True):
        result[a:b] = sorted(result[a:b], key=lambda i: data[i + 8 : i + depth])
    return np.array(result, dtype=np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` in the order of the suffixes that begin there, compared over ``depth`` bytes at least."""
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger; the end counts as smallest.
    differs = np.append(text[1:] != text[:-1], True)
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text, 0)[following + 1] > text
    smaller[following == n - 1] = False
    direct = _sorted_directly(text, np.flatnonzero(smaller), depth)
    starts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate([*induced[byte], np.zeros(0, np.int64)])
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket.append(direct[starts[byte] : starts[byte + 1]])
        full = np.concatenate(bucket)
        order.append(full)
        before = full[full > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.searchsorted(text[before], np.arange(257))
        for larger in np.unique(text[before]).tolist():
            induced[larger].append(before[cuts[larger] : cuts[larger + 1]])
    return np.concatenate(order)


def repeated_starts(strings: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each string, the places from which ``length`` bytes also occur elsewhere, in a copy of the string or another place."""
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", dtype=np.uint8)
    sizes = np.array([len(s) for s in strings])
    begins = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(text), dtype=bool)
    repeated = np.zeros(len(text), dtype=bool)
    for b, size, n in zip(begins, sizes, copies, strict=True):
        whole[b : b + size - length + 1] = True
        repeated[b : b + size - length + 1] = n > 1
    order = suffix_order(text, length)
    order = order[whole[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    # Most neighbours differ at either end of their windows or are known repeats; only the others are compared in full.
    ends, one, other = _eight_bytes(text), order[:-1], order[1:]
    far = max(0, length - 8)
    likely = np.flatnonzero((ends[one + far] == ends[other + far]) & ~(repeated[one] & repeated[other])) if length >= 8 else np.arange(len(one))
    for i in range(0, len(likely), 1 << 14):
        a, b = one[likely[i : i + (1 << 14)]], other[likely[i : i + (1 << 14)]]
        equal = (windows[a] == windows[b]).all(axis=1)
        repeated[a[equal]] = repeated[b[equal]] = True
    return [np.flatnonzero(repeated[b : b + size]) for b, size in zip(begins, sizes, strict=True)]


def _find_repeats(length: int):
    names = [c.split()[0] for c in REPEATS.split(", ")]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Strings(length)

        def sort(rows: list[tuple]) -> pa.RecordBatch:
            found = []
            for (gram, string, size, *_), starts in zip(rows, repeated_starts([r[4] for r in rows], [r[3] for r in rows], length), strict=True):
                if len(starts):
                    gaps = np.flatnonzero(np.diff(starts) > 1)
                    firsts, lasts = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + length
                    found += [(gram, string, size, int(a), int(b), None, None) for a, b in zip(firsts, lasts, strict=True)]
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def windows(rows: list[tuple]) -> pa.RecordBatch:
            number, start, content = cutter.windows([r[4] for r in rows])
            gram, string, size, n = (np.array([r[i] for r in rows])[number] for i in range(4))
            columns = (gram, string, size, start, start + length, content.view(np.int64), n)
            return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], names)

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                large = row[5]
                if held and (large != held[-1][5] or size >= SORT_BYTES and (large or row[0] != held[-1][0])):
                    yield (windows if held[-1][5] else sort)(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield (windows if held[-1][5] else sort)(held)

    return find


def _counted_windows(found: DataFrame, length: int) -> DataFrame:
    """The runs of windows that occur more than once, of the strings whose windows are still to be counted."""
    windows = found.where("window is not null")
    again = windows.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1").select("window")
    string = ["gram", "string", "bytes"]
    places = windows.join(again, "window").groupBy(*string).agg(F.array_sort(F.collect_set("first")).alias("places"))
    # Neighbouring places are as far from their ranks.
    runs = places.select(*string, F.posexplode("places").alias("rank", "place")).groupBy(*string, (F.col("place") - F.col("rank")).alias("run"))
    return runs.agg(F.min("place").alias("first"), (F.max("place") + length).alias("last")).drop("run")


def find_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """For each different text with repeated passages (``text_id``, its 64-bit hash), their ``spans`` in bytes; spans may overlap.

    No task holds more than ``group_bytes`` of strings that share a gram; the result is the same for any value.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).where(F.octet_length("text") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _Strings(length)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for number, start, size, gram, content in strings.cut(*text_bytes(batch.column(1))):
                arrays = [ids[number], start.astype(np.int32), size.astype(np.int32), gram.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["text_id", "start", "bytes", "gram", "string"])

    # Copies of a text have the same spans, so they are counted and looked at once.
    places = stage_table(texts.mapInArrow(cut, WINDOWS).groupBy("text_id", "start", "bytes", "gram", "string").count(), "passages")
    # Written out, so that the join after it is one of two plain tables, of which Spark can split a common gram's rows.
    grams = stage_table(places.groupBy("gram").agg(F.sum("count").alias("total")).where("total > 1").select("gram"), "shared-grams")
    shared = stage_table(places.join(grams, "gram"), "shared-passages")
    wanted = stage_table(shared.groupBy("gram", "string", "bytes").agg(F.sum("count").alias("n"), F.min("text_id").alias("text_id"), F.min_by("start", "text_id").alias("start")), "different-passages")
    # A group is as large as its different strings, however many texts hold each.
    large = wanted.groupBy("gram").agg(F.sum("bytes").alias("total")).where(F.col("total") > group_bytes).select("gram", F.lit(True).alias("large"))
    sized = wanted.join(large, "gram", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    content = texts.dropDuplicates(["text_id"]).join(sized, "text_id").select("gram", "string", "bytes", "n", F.expr("substring(cast(text as binary), start + 1, bytes)").alias("content"), "large")
    dealt = content.repartition("gram", F.when(F.col("large"), F.col("string"))).sortWithinPartitions("large", "gram")
    found = stage_table(dealt.mapInArrow(_find_repeats(length), REPEATS), "repeated-strings")
    columns = ["gram", "string", "bytes", "first", "last"]
    repeats = found.where("window is null").select(*columns).unionByName(_counted_windows(found, length).select(*columns))
    return shared.join(repeats, ["gram", "string", "bytes"]).groupBy("text_id").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("spans"))


CUT = T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])


@F.arrow_udf(returnType=CUT)
def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        text = text or b""
        kept, at, count = [], 0, 0
        joined: list[list[int]] = []
        for first, last in sorted((s["first"], s["last"]) for s in found or ()):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        for first, last in joined:
            kept.append(text[at:first])
            at, count = last, count + 1
        kept.append(text[at:])
        rest = b"".join(kept)
        rows.append({"kept": rest, "n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": count})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per text: its key, the remaining bytes (``kept``), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Repeats are judged on the texts as given, overlapping ones included. Every occurrence
    goes, the first too. Null and short texts lose nothing. ``kept`` may begin or end within
    a character. Texts count as equal if their 64-bit hashes are, and so do the windows of
    strings that share a gram and together exceed ``group_bytes``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    return rows.join(find_repeats(docs, text, length, group_bytes), "text_id", "left").select("key", _cut_out("text", "spans").alias("cut")).select(F.col("key").alias(key), "cut.*")
