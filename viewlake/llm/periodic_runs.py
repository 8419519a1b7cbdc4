"""Finds passages that repeat themselves at once, such as a sentence said five times in a row.

A run is a longest stretch of words in which words one ``period`` apart are equal. Every run
repeats a Lyndon word, one smaller than all its own endings, in one of two orders of the
words: the usual or the reverse one. So the longest Lyndon words that begin at each place, in
both orders, name all possible periods. They come from the first phase of suffix sorting by
grouping. How far the text then equals itself one period further on gives the ends of the run.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from viewlake.llm.storage import bound_batches

MIN_LENGTH, MIN_REPEATS = 6, 4


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of a text, given as ranks 0, 1, 2 and so on.

    Places are grouped by the word known to begin there, at first a single symbol. Groups are
    closed from the greatest word down: their words are final, and each is appended to that of the
    nearest open place before it. Places that gained equally often from equal words form a
    new group just above their old one.
    """
    n = len(ranks)
    # Open places as a linked list; the last item stands for both of its ends.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    group, lengths = list(ranks), [0] * n
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top = len(members) - 1
    while top >= 0:
        gains: dict[int, int] = {}
        for place in members[top]:
            if group[place] == top:
                left, right = before[place], after[place]
                lengths[place] = right - place
                before[right], after[left] = left, right
                if left >= 0:
                    gains[left] = gains.get(left, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for place, times in gains.items():
            moving.setdefault((group[place], times), []).append(place)
        # What gained most comes highest, so it is put in first and the others below it.
        for old, times in sorted(moving, reverse=True):
            new, above = len(members), higher[old]
            members.append(moving[old, times])
            for place in members[new]:
                group[place] = new
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
        top = lower[top]
    return lengths


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many items ``a`` and ``b`` have in common from their beginning."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        end = min(done + step, n)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return n


def _runs_of_stretch(words: list[bytes], min_length: int, min_repeats: int) -> set[tuple[int, int, int]]:
    rank = {w: i for i, w in enumerate(sorted(set(words)))}
    text = np.array([rank[w] for w in words])
    found = set()
    for ranks in (text, len(rank) - 1 - text):
        period = np.array(lyndon_lengths(ranks.tolist()))
        place = np.arange(len(text))
        # A run holds its Lyndon word whole, one after another, at least once less than it has periods.
        for i in range(1, min_repeats - 1):
            next_place = place + i * period[place]
            place = place[next_place < len(text)]
            place = place[period[place + i * period[place]] == period[place]]
        known: dict[int, int] = {}
        for i in place.tolist():
            p = int(period[i])
            if i + p <= known.get(p, 0):
                continue
            start = i - _common(text[:i][::-1], text[p : i + p][::-1])
            end = i + p + _common(text[i:], text[i + p :])
            if end - start >= max(min_length, min_repeats * p):
                known[p] = end
                found.add((start, end - start, p))
    return found


def word_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_length`` (3 or more) words and ``min_repeats`` (2 or more) periods as (start, length, period), in order.

    Any three words in a row within a run occur there almost as often as the run has periods.
    Words that no such triple covers are in no run, so only the stretches between them are searched.
    """
    triples = Counter(zip(words, words[1:], words[2:]))
    least = min(min_repeats - 1, min_length - 2)
    if max(triples.values(), default=0) < least:
        return []
    found, start = [], 0
    for frequent, stretch in groupby(triples[t] >= least for t in zip(words, words[1:], words[2:])):
        end = start + sum(1 for _ in stretch)
        if frequent and end + 2 - start >= min_length:
            found += [(start + i, length, p) for i, length, p in _runs_of_stretch(words[start : end + 2], min_length, min_repeats)]
        start = end
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds beyond its first period."""
    kept, until = [], 0
    for start, length, period in sorted((s + p, n - p, p) for s, n, p in runs):
        kept += words[until:start]
        until = max(until, start + length)
    return kept + words[until:]


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


@F.arrow_udf(returnType=_FOUND)
def _search(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.cast(pa.binary()):
        words = (text.as_py() or b"").split()
        found = word_runs(words)
        runs = [{"start": start, "length": length, "period": period} for start, length, period in found]
        rows.append({"n_words": len(words), "runs": runs, "collapsed": b" ".join(collapse(words, found)).decode()})
    return pa.array(rows, to_arrow_type(_FOUND))


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``repeats``: ``n_words``, the ``runs`` by start and period, and the text ``collapsed``.

    Words are separated by ASCII white space and compared exactly. ``collapsed`` has the words that no
    run holds beyond its first period, joined by single spaces. A null text is an empty one,
    with no runs. A column ``repeats`` of ``docs`` is replaced.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn("repeats", _search(F.col(text)))
