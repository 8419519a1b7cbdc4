"""Tells toxic texts from ordinary ones by how well two zstandard dictionaries compress them.

zstandard trains one dictionary on ordinary text and one on what toxic text has beside it: the
stretches of letters that are far more frequent there. Each window of a text is compressed
with the ordinary dictionary alone and with both. The bytes that the toxic one saves, summed over
the text, are turned, with the text's length, into a probability by a curve fitted on labelled
texts that the dictionaries have not seen.

zstandard needs matches of seven bytes and spends a few bytes on each, more than a short
insult would save. So every place of a text is written as six bytes that depend on the four
letters beginning there: five letters in common make a match, four do not, and each match
saves more than it costs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import bound_batches
from viewlake.llm.text_arrays import mix

RUN = 5  # letters that must be typical of toxic text
CODED = 4  # letters that decide one place's code
CODE_BYTES = 6
WINDOW_PLACES = 200
# A window ends with this run, so that zstandard always has something to compress and never stores it as it is.
PADDING = bytes(64)

# The sample that the model is fitted on: texts of each label, and their length in characters.
SAMPLE_TOXIC = 1500
SAMPLE_ORDINARY = 3000
SAMPLE_CHARS = 20_000
# A run is typical if it makes up so many times the share of toxic texts that it has of the others, and is found in this share of toxic texts.
MIN_RATIO = 8.0
MIN_SHARE = 0.03
# Largest size of each dictionary, and of the pieces that zstandard makes it of.
TOXIC_BYTES, TOXIC_PIECE = 8 << 10, 16 * CODE_BYTES
ORDINARY_BYTES, ORDINARY_PIECE = 2 << 10, 8 * CODE_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """Two trained dictionaries and the weights of the curve."""

    toxic: bytes
    ordinary: bytes
    curve: tuple[float, float, float]


def _normal(text: str | None) -> np.ndarray:
    """White space as single blanks, A-Z as a-z, a blank at either end."""
    return np.frombuffer(b" " + b" ".join((text or "").encode().lower().split()) + b" ", dtype=np.uint8)


def _runs(text: np.ndarray, whole: bool = False) -> np.ndarray:
    """All runs of ``RUN`` letters as numbers; unless ``whole``, only those within words (a blank may lead or follow)."""
    n = len(text) - RUN + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    value = np.zeros(n, dtype=np.uint64)
    inner_blank = np.zeros(n, dtype=bool)
    for i in range(RUN):
        value = value << np.uint64(8) | text[i : i + n].astype(np.uint64)
        if 0 < i < RUN - 1:
            inner_blank |= text[i : i + n] == 0x20
    return value if whole else value[~inner_blank]


def _typical(toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> np.ndarray:
    """The runs that tell toxic texts from ordinary ones, sorted."""
    runs, counts = np.unique(np.concatenate([*toxic, np.zeros(0, np.uint64)]), return_counts=True)
    _, texts = np.unique(np.concatenate([*map(np.unique, toxic), np.zeros(0, np.uint64)]), return_counts=True)
    other_runs, other_counts = np.unique(np.concatenate([*ordinary, np.zeros(1, np.uint64)]), return_counts=True)
    at = np.minimum(np.searchsorted(other_runs, runs), len(other_runs) - 1)
    elsewhere = np.where(other_runs[at] == runs, other_counts[at], 0) + 0.5
    ratio = counts / max(1, counts.sum()) / (elsewhere / other_counts.sum())
    return runs[(ratio >= MIN_RATIO) & (texts >= max(5, MIN_SHARE * len(toxic)))]


def _typical_stretches(text: np.ndarray, typical: np.ndarray) -> list[bytes]:
    """The stretches of a text that typical runs cover without a gap."""
    is_typical = np.isin(_runs(text, whole=True), typical).astype(np.int8)
    begins, ends = (np.flatnonzero(np.diff(is_typical, prepend=0, append=0) == step) for step in (1, -1))
    return [_codes(text[a : b + RUN - 1]) for a, b in zip(begins, ends)]


def _windows(text: np.ndarray) -> list[bytes]:
    """A text's codes in windows. Neighbours share a place, so no run is cut."""
    codes, step = _codes(text), WINDOW_PLACES * CODE_BYTES
    return [codes[i : i + step + CODE_BYTES] for i in range(0, len(codes), step)]


def _trained(samples: list[bytes], size: int, piece: int) -> bytes:
    """A dictionary that zstandard trains on the samples; of too few for that, the samples themselves.

    zstandard takes the best piece from each stretch of its input in turn, so equal samples must not lie together.
    """
    samples = sorted(samples)
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(size, samples, k=piece, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


def _codes(text: np.ndarray) -> bytes:
    n = len(text) - CODED + 1
    value = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(CODED if n > 0 else 0):
        value = value << np.uint64(8) | text[i : i + n].astype(np.uint64)
    return mix(value + np.uint64(1)).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, window_log=17, hash_log=18, write_content_size=0, write_dict_id=0)
    # zstandard does not look up the last bytes of a dictionary, so it ends with some to spare.
    dictionary = zstandard.ZstdCompressionDict(content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class _Scorer:
    def __init__(self, toxic: bytes, ordinary: bytes):
        # Noise in place of the toxic dictionary keeps the ordinary one equally far away, so ordinary text costs the same with both.
        noise = np.random.default_rng(0).bytes(len(toxic))
        self.both, self.ordinary = _compressor(ordinary + toxic), _compressor(ordinary + noise)

    def saved(self, text: str | None) -> int:
        """Bytes that the toxic dictionary saves over all windows."""
        windows = [w + PADDING for w in _windows(_normal(text))]
        return sum(len(self.ordinary.compress(w)) - len(self.both.compress(w)) for w in windows)


def _measures(scorer: _Scorer, texts: list[str | None]) -> np.ndarray:
    """What the curve is over, one row per text: the logarithms of the saved bytes and of the length, and one."""
    saved = np.array([scorer.saved(t) for t in texts], dtype=float)
    length = np.array([len(t or "") for t in texts], dtype=float)
    return np.stack([np.log1p(np.maximum(saved, 0)), np.log1p(length) / 5, np.ones(len(texts))], axis=1)


def _chance(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x @ curve))


def _curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """The weights of a logistic curve over the measures, lightly held towards zero."""
    w = np.zeros(3)
    for _ in range(50):
        p = _chance(x, w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (p - toxic) + 0.1 * w)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the model on at most ``SAMPLE_TOXIC`` and ``SAMPLE_ORDINARY`` labelled texts, drawn by a hash of their key.

    Only this bounded sample reaches the driver. Rows with a null key or label, and texts
    longer than ``SAMPLE_CHARS``, are not drawn. Without toxic examples nothing is toxic.
    """
    bound_batches(docs.sparkSession)
    keys = labels.select(F.col(key).alias("_key"), F.col(label).alias("_toxic")).where("_key is not null")
    draw = F.xxhash64(F.col("_key").cast("string"), F.lit("sample"))
    picked = keys.where("_toxic = 1").orderBy(draw, "_key").limit(SAMPLE_TOXIC).union(keys.where("_toxic = 0").orderBy(draw, "_key").limit(SAMPLE_ORDINARY))
    rows = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .where(F.char_length("_text") <= SAMPLE_CHARS)
        .join(F.broadcast(picked), "_key")
        .select("_toxic", "_text", (F.pmod(F.xxhash64(F.col("_key").cast("string")), F.lit(5)) < 3).alias("first"))
        .collect()
    )
    toxic, ordinary = ([_normal(r["_text"]) for r in rows if r["first"] and bool(r["_toxic"]) == kind] for kind in (True, False))
    rest = [r for r in rows if not r["first"]]
    if not rest or not toxic:
        return ToxicityModel(b"", b"", (0.0, 0.0, -10.0))
    typical = _typical([_runs(t) for t in toxic], [_runs(t) for t in ordinary])
    dictionaries = (
        _trained([stretch for t in toxic for stretch in _typical_stretches(t, typical)], TOXIC_BYTES, TOXIC_PIECE),
        _trained([window for t in ordinary for window in _windows(t)], ORDINARY_BYTES, ORDINARY_PIECE),
    )
    scorer = _Scorer(*dictionaries)
    return ToxicityModel(*dictionaries, _curve(_measures(scorer, [r["_text"] for r in rest]), np.array([r["_toxic"] for r in rest], dtype=float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely a whole text is toxic, from 0 to 1. Null texts count as empty; nothing is saved in empty and blank ones."""

    @F.arrow_udf(returnType="double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model.toxic, model.ordinary)
        for texts in batches:
            yield pa.array(_chance(_measures(scorer, texts.to_pylist()), np.array(model.curve)))

    return score.asNondeterministic()(text)
