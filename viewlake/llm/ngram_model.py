"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Counting: tasks reduce their texts to sorted arrays of distinct hashes and counts, cut by
hash range into shards; Spark brings the parts of each shard together, and one task per
shard merges them and writes the shard as a sorted array to the shared folder. Scoring:
every worker memory-maps these files, so the model may be larger than a worker's memory
and its pages are shared by all workers of a machine. Only a few numbers per shard reach
the driver.

Words are told apart by 64-bit hashes while counting, and then by their place in the
sorted vocabulary. A text ends with an end token, which is counted and scored like a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import bound_batches, map_array, stage_table, write_file
from viewlake.llm.text_arrays import mix, row_blocks, text_bytes, word_hashes
from viewlake.session import scratch_dir

END = np.uint64(0x0123456789ABCDEF)
LOW = np.uint64(0xFFFFFFFF)
BITS = np.uint64(32)
# Tokens that a task counts before it passes the counts on.
FLUSH_TOKENS = 1 << 19
# A task merges one shard at a time, so more shards than partitions lower its memory.
SHARDS_PER_PARTITION = 4
# Text that is scored at once; a worker needs about a hundred times as much memory as this.
SCORED_BYTES = 1 << 19
# Vocabulary entries that one task gathers the statistics of.
BLOCK_WORDS = 1 << 18

PARTS = "shard int, keys binary, counts binary"
SCORES = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def pack(values: np.ndarray, rising: bool) -> bytes:
    """Numbers as eight planes of bytes, of differences if ``rising``: the upper planes are nearly all zero and compress away."""
    values = np.diff(values, prepend=np.uint64(0)) if rising else values.astype(np.uint64)
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes, rising: bool) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if rising else values


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Cuts the range of 64-bit values into equal parts."""
    return ((hashes >> BITS) * np.uint64(shards)) >> BITS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, the end tokens included, and the number of tokens of each text."""
    words, per_text = word_hashes(*text_bytes(texts))
    return np.insert(words, np.cumsum(per_text), END), per_text + 1


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and for each the sums of its values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def _counter(keys_of: Callable[[pa.Array], np.ndarray], spread: Callable[[np.ndarray], np.ndarray], shards: int):
    """A task's part of counting: distinct keys and counts, shard by shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[np.ndarray]) -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            shard = _shard(spread(keys), shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            rows = [(s, order[cuts[s] : cuts[s + 1]]) for s in range(shards) if cuts[s] < cuts[s + 1]]
            return pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in rows], pa.int32()), pa.array([pack(keys[i], True) for _, i in rows], pa.binary()), pa.array([pack(counts[i], False) for _, i in rows], pa.binary())],
                ["shard", "keys", "counts"],
            )

        held: list[np.ndarray] = []
        for batch in batches:
            for texts in row_blocks(batch.column(0)):
                held.append(keys_of(texts))
                if sum(map(len, held)) >= FLUSH_TOKENS:
                    yield flush(held)
                    held = []
        if held:
            yield flush(held)

    return count


def _merged(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [unpack(x.as_buffer(), True) for x in part["keys"]]
    counts = [unpack(x.as_buffer(), False) for x in part["counts"]]
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _write_array(uri: str, values: np.ndarray) -> None:
    write_file(uri, lambda out: out.write(np.ascontiguousarray(values)))


@dataclass(frozen=True)
class Vocabulary:
    """Where the words' hashes and counts are, and the place of each shard's first word."""

    folder: str
    begins: tuple[int, ...]
    tokens: int

    @property
    def size(self) -> int:
        return self.begins[-1]

    @property
    def shards(self) -> int:
        return len(self.begins) - 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; unknown words have the number ``size`` + 1 and count 0."""
        wanted, back = np.unique(hashes, return_inverse=True)
        numbers = np.full(len(wanted), self.size + 1, dtype=np.uint64)
        counts = np.zeros(len(wanted), dtype=np.uint64)
        cuts = np.searchsorted(_shard(wanted, self.shards), np.arange(self.shards + 1, dtype=np.uint64))
        for s in range(self.shards):
            own = slice(cuts[s], cuts[s + 1])
            if cuts[s] == cuts[s + 1] or self.begins[s] == self.begins[s + 1]:
                continue
            keys = _mapped(f"{self.folder}/words-{s}.keys", "<u8")
            at = np.minimum(np.searchsorted(keys, wanted[own]), len(keys) - 1)
            known = keys[at] == wanted[own]
            numbers[own][known] = (at[known] + self.begins[s]).astype(np.uint64)
            counts[own][known] = _mapped(f"{self.folder}/words-{s}.counts", "<u8")[at[known]]
        return numbers[back], counts[back]


@lru_cache(maxsize=None)
def _mapped(uri: str, dtype: str) -> np.ndarray:
    return map_array(uri, dtype)


def _pairs(vocabulary: Vocabulary, numbers: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each token with the one before it; texts begin after the number ``size``."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[np.cumsum(per_text) - per_text] = vocabulary.size
    return before << BITS | numbers


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """The three discounts of modified Kneser-Ney from how many keys occur once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    counts = counts.astype(np.float64)
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0)


@dataclass(frozen=True)
class PairModel:
    vocabulary: Vocabulary
    shards: int
    blocks: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float

    def _pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        wanted, back = np.unique(pairs, return_inverse=True)
        shard = _shard(mix(wanted), self.shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1, dtype=np.uint64))
        counts = np.zeros(len(wanted), dtype=np.uint64)
        for s in range(self.shards):
            own = order[cuts[s] : cuts[s + 1]]
            if len(own) and len(keys := _mapped(f"{self.vocabulary.folder}/pairs-{s}.keys", "<u8")):
                at = np.minimum(np.searchsorted(keys, wanted[own]), len(keys) - 1)
                stored = _mapped(f"{self.vocabulary.folder}/pairs-{s}.counts", "<u4")
                stored = stored if len(stored) == len(keys) else stored.view("<u8")
                counts[own] = np.where(keys[at] == wanted[own], stored[at], 0)
        return counts[back]

    def _statistic(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """One of the arrays over the vocabulary (and the begin of texts), 0 for unknown words."""
        wanted, back = np.unique(numbers, return_inverse=True)
        values = np.zeros(len(wanted))
        cuts = np.searchsorted(wanted, np.append(np.arange(self.blocks) * BLOCK_WORDS, self.vocabulary.size + 1).astype(np.uint64))
        for b in range(self.blocks):
            if cuts[b] < cuts[b + 1]:
                own = wanted[cuts[b] : cuts[b + 1]].astype(np.int64) - b * BLOCK_WORDS
                values[cuts[b] : cuts[b + 1]] = _mapped(f"{self.vocabulary.folder}/{name}-{b}", "<f4")[own]
        return values[back]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: its tokens, those seen in training, and its log10 probability with add-one counts and with the model."""
        tokens, per_text = _tokens(texts)
        numbers, counts = self.vocabulary.find(tokens)
        pairs = _pairs(self.vocabulary, numbers, per_text)
        before = pairs >> BITS
        alone = _discounted(self._statistic("followed", numbers), self.word_discounts) / max(1, self.pairs) + self.word_rest / (self.vocabulary.size + 1)
        total = self._statistic("total", before)
        seen = _discounted(self._pair_counts(pairs), self.pair_discounts) / np.maximum(total, 1)
        chance = np.where(total > 0, seen + self._statistic("rest", before) * alone, alone)
        base = np.log10((counts + np.uint64(1)) / (self.vocabulary.tokens + self.vocabulary.size + 1))
        first = np.cumsum(per_text) - per_text
        return {
            "n_tokens": per_text.astype(np.int64),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(chance), first),
        }


def _count_words(texts: DataFrame, folder: str, shards: int) -> Vocabulary:
    parts = texts.mapInArrow(_counter(lambda t: _tokens(t)[0], lambda keys: keys, shards), PARTS)

    def merge(part: pa.Table) -> pa.Table:
        shard = part["shard"][0].as_py()
        keys, counts = _merged(part)
        _write_array(f"{folder}/words-{shard}.keys", keys)
        _write_array(f"{folder}/words-{shard}.counts", counts)
        return pa.table({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())]})

    found = {r["shard"]: r for r in parts.groupBy("shard").applyInArrow(merge, "shard bigint, words bigint, tokens bigint").collect()}
    begins = [0]
    for s in range(shards):
        begins.append(begins[-1] + (found[s]["words"] if s in found else 0))
    if begins[-1] >= 1 << 32:
        raise ValueError("the vocabulary has more than 2**32 words")
    return Vocabulary(folder, tuple(begins), sum(r["tokens"] for r in found.values()))


def fit_pair_model(texts: DataFrame, text: str = "text") -> PairModel:
    """Counts all words and word pairs of ``texts`` and writes the model to the shared scratch folder.

    The number of shards follows the session's shuffle partitions. Null and empty texts
    consist of their end token. Without any text every token is unknown.
    """
    spark = texts.sparkSession
    bound_batches(spark)
    folder, shards = scratch_dir(spark, "pair-model"), SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select(F.col(text).alias("text"))
    vocabulary = _count_words(rows, folder, shards)

    def pairs_of(column: pa.Array) -> np.ndarray:
        tokens, per_text = _tokens(column)
        return _pairs(vocabulary, vocabulary.find(tokens)[0], per_text)

    def merge(part: pa.Table) -> pa.Table:
        """Writes a shard of pairs; passes on, by block of the vocabulary, what they say about their words."""
        shard = part["shard"][0].as_py()
        keys, counts = _merged(part)
        _write_array(f"{folder}/pairs-{shard}.keys", keys)
        # Four bytes a count, or eight if any count needs them; the length of the file tells which.
        _write_array(f"{folder}/pairs-{shard}.counts", counts.astype("<u4" if counts.max() < 1 << 32 else "<u8"))
        once = [(counts == k).astype(np.uint64) for k in (1, 2)]
        leading = _summed(keys >> BITS, counts, *once, (counts > 2).astype(np.uint64))
        following = _summed(keys & LOW, np.ones(len(keys), dtype=np.uint64))
        rows = [(-1, "counts", [np.array([(counts == k).sum() for k in (1, 2, 3, 4)] + [len(keys)])])]
        for kind, (words, *values) in (("leading", leading), ("following", following)):
            block = words // np.uint64(BLOCK_WORDS)
            for b in np.unique(block):
                own = slice(*np.searchsorted(block, [b, b + np.uint64(1)]))
                rows.append((int(b), kind, [words[own], *(v[own] for v in values)]))
        return pa.table(
            {"block": pa.array([b for b, _, _ in rows], pa.int32()), "kind": [k for _, k, _ in rows], "arrays": pa.array([[pack(a, False) for a in x] for _, _, x in rows], pa.list_(pa.binary()))}
        )

    parts = rows.mapInArrow(_counter(pairs_of, mix, shards), PARTS)
    facts = stage_table(parts.groupBy("shard").applyInArrow(merge, "block int, kind string, arrays array<binary>"), "pair-facts")
    counted = sum((unpack(r["arrays"][0], False).astype(np.int64) for r in facts.where("block = -1").select("arrays").collect()), np.zeros(5, np.int64))
    pair_discounts = _discounts(counted[:4].tolist())
    blocks = vocabulary.size // BLOCK_WORDS + 1

    def gather(part: pa.Table) -> pa.Table:
        """Writes a block's statistics: how often a word leads a pair, what share it leaves to unseen pairs, how many words it follows."""
        block = part["block"][0].as_py()
        total, rest, followed = (np.zeros(BLOCK_WORDS) for _ in range(3))
        for kind, arrays in zip(part["kind"].to_pylist(), part["arrays"].to_pylist(), strict=True):
            words, *values = (unpack(a, False).astype(np.int64) for a in arrays)
            words -= block * BLOCK_WORDS
            if kind == "leading":
                total[words] += values[0]
                rest[words] += sum(d * v for d, v in zip(pair_discounts, values[1:], strict=True))
            else:
                followed[words] += values[0]
        for name, values in (("total", total), ("rest", rest / np.maximum(total, 1)), ("followed", followed)):
            _write_array(f"{folder}/{name}-{block}", values.astype("<f4"))
        return pa.table({"counts": pa.array([[int((followed == k).sum()) for k in (1, 2, 3, 4)] + [int((followed > 2).sum())]], pa.list_(pa.int64()))})

    gathered = facts.where("block >= 0").groupBy("block").applyInArrow(gather, "counts array<bigint>").collect()
    n = np.sum([r["counts"] for r in gathered], axis=0) if gathered else np.zeros(5, np.int64)
    word_discounts = _discounts(n[:4].tolist())
    pairs = int(counted[4])
    word_rest = float(np.dot(word_discounts, n[[0, 1, 4]])) / pairs if pairs else 1.0
    return PairModel(vocabulary, shards, blocks if gathered else 0, pairs, pair_discounts, word_discounts, word_rest)


def text_score(text: Column, model: PairModel) -> Column:
    """Scores whole texts; see ``PairModel.score``. Perplexity is ``10 ** (-score / n_tokens)``."""

    @F.arrow_udf(returnType=SCORES)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.score(block) for block in row_blocks(batch, SCORED_BYTES)]
            columns = {name: np.concatenate([p[name] for p in parts]) for name in ("n_tokens", "n_known", "base_score", "score")} if parts else {}
            names = list(columns) or ["n_tokens", "n_known", "base_score", "score"]
            arrays = [pa.array(columns[name]) if parts else pa.array([], pa.int64() if name.startswith("n_") else pa.float64()) for name in names]
            yield pa.StructArray.from_arrays(arrays, names)

    return score.asNondeterministic()(text)
