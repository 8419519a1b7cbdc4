"""Finds benchmark questions and answers that a training text repeats.

Every window of 13 words holds a whole block of 7, if an item is cut into blocks from its
beginning. So the blocks form one Aho-Corasick automaton over word numbers, of about one state per word of
the benchmark, and each text is scanned once. Where a block occurs, the six words on either side
tell whether a window does.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.llm.storage import bound_batches

WINDOW_WORDS = 13
# Windows of this many bytes of benchmark text share an automaton; a larger benchmark is scanned in several.
BLOCK_BYTES = 32 << 20

# Words are runs of digits, ASCII letters (A-Z as a-z) and all characters beyond ASCII.
_FOLD = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class WindowIndex:
    """The automaton over the windows of some items. ``items`` holds (item id, text) pairs."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.ids = [item_id for item_id, _ in items]
        places: dict[tuple[int, ...], list[int]] = {}
        gap = array("i", [-1] * window)
        benchmark, begins = array("i", gap), []
        for _, text in items:
            own = array("i", (self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)))
            begins.append(len(benchmark))
            # An item shorter than a window is found whole.
            size = self.block if len(own) >= window else len(own)
            for i in range(0, len(own) - size + 1, size) if own else ():
                places.setdefault(tuple(own[i : i + size]), []).append(begins[-1] + i)
            benchmark += own + gap
        self.benchmark, self.begins = np.array(benchmark), np.array(begins)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.sizes, ends = array("i"), array("q", [0])
        for number, (key, found) in enumerate(places.items()):
            self.automaton.add_word(key, number)
            self.sizes.append(len(key))
            ends.append(ends[-1] + len(found))
        self.ends = ends
        self.places = np.fromiter((p for found in places.values() for p in found), dtype=np.int64, count=ends[-1])
        self.empty = not places
        if places:
            self.automaton.make_automaton()

    def _around(self, text: np.ndarray, at: int, places: np.ndarray, step: int) -> np.ndarray:
        """How many words before (``step`` -1) or after a block the text at ``at`` shares with the benchmark at each place, up to those of a window."""
        away = step * np.arange(1, self.window - self.block + 1)
        return np.logical_and.accumulate(self.benchmark[places[:, None] + away] == text[at + away], axis=1).sum(axis=1)

    def find(self, text: str | None) -> tuple[int, set[int], set[str]]:
        """The number of words, the places of words within a window, and the items those windows belong to."""
        own = words(text)
        hits: set[int] = set()
        items: set[str | None] = set()
        if own and not self.empty:
            numbers = tuple(map(self.numbers.get, own, repeat(0)))
            padded = None
            for end, key in self.automaton.iter(numbers):
                size, places = self.sizes[key], self.places[self.ends[key] : self.ends[key + 1]]
                start = end + 1 - size
                owners = np.searchsorted(self.begins, places, side="right") - 1
                # A short item ends where its words do; a block of a long one is a part of a window.
                whole = (self.benchmark[places - 1] == -1) & (self.benchmark[places + size] == -1)
                if whole.any():
                    hits.update(range(start, end + 1))
                    items.update(self.ids[i] for i in np.unique(owners[whole]))
                if size == self.block and not whole.all():
                    if padded is None:
                        padded = np.zeros(len(own) + 2 * self.window, dtype=np.int32)
                        padded[self.window : -self.window] = numbers
                    before = self._around(padded, start + self.window, places, -1)
                    after = self._around(padded, end + self.window, places + size - 1, 1)
                    found = before + after + size >= self.window
                    for left, right in {(int(x), int(y)) for x, y in zip(before[found], after[found])}:
                        hits.update(range(start - left, end + 1 + right))
                    items.update(self.ids[i] for i in np.unique(owners[found]))
        return len(own), hits, {x for x in items if x is not None}


_built: dict[str, WindowIndex] = {}


def _index(name: str, items: Broadcast, window: int) -> WindowIndex:
    """The automaton of one block of items, built once in a worker process, not once per task."""
    if name not in _built:
        _built.clear()
        _built[name] = WindowIndex(items.value, window)
    return _built[name]


def _scanner(items: Broadcast, window: int):
    name = uuid.uuid4().hex

    @F.arrow_udf(returnType=FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _index(name, items, window)
        for texts, before in batches:
            rows = []
            for text, earlier in zip(texts.to_pylist(), before.to_pylist(), strict=True):
                n, hits, ids = index.find(text)
                if earlier:
                    hits |= set(earlier["hits"])
                    ids |= set(earlier["items"])
                rows.append({"n_words": n, "hits": sorted(hits), "items": sorted(ids)})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return scan.asNondeterministic()


def find_benchmark(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> Column:
    """A column telling what each text repeats of the benchmark.

    ``n_words`` counts the text's words, ``hits`` lists the places (from 0) of words that
    lie within an occurrence of a window, and ``items`` the ids, sorted as text, of the
    items with such windows. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. Null and wordless texts have no hits; items without words
    are never found; items with a null id count as hits but are not listed; items with equal
    ids are one item.

    The benchmark passes through the driver in blocks of at most ``BLOCK_BYTES``.
    """
    spark = benchmark.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = _scanner(spark.sparkContext.broadcast([tuple(r) for r in part.collect()]), window)(text, found)
    return found


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@F.arrow_udf(returnType=SPANS)
def hit_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """The places of ``hits`` in the original text: code points, end exclusive, neighbouring words joined."""
    rows = []
    for text, places in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
        spans: list[dict] = []
        wanted = set(places or ())
        last = -2
        for i, m in enumerate(_WORD.finditer(text or "")) if wanted else ():
            if i in wanted:
                if i == last + 1:
                    spans[-1]["end"] = m.end()
                else:
                    spans.append({"start": m.start(), "end": m.end()})
                last = i
        rows.append(spans)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the text's words belong to benchmark windows."""
    n_hit = F.size(found["hits"])
    return (n_hit > 0) & (20 * n_hit >= found["n_words"])
