"""Finds credentials in texts: by their known forms, and by how random an unmarked string is.

Known forms are three patterns. Any other string of letters and digits is judged by three
tests of randomness over the alphabet of its encoding: even use of the alphabet (chi-squared),
runs above and below the middle, and correlation of neighbours. A random key's p-value falls
anywhere from 0 to 1 with equal chance, ordinary names and paths give values near 0. So the
upper half of all values tells how many keys there are, and from that follows, for each
class of length, the lowest p-value at which at most ``FALSE_SHARE`` of the reported
strings are ordinary ones. A string counts once there, however often it occurs: copies say
nothing new about how keys and names differ.

Everything is built from Spark SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.storage import stage_table

# Known forms; the value of an assignment is group 1.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Stands for every character of a known form while unmarked strings are searched: a code that no character has.
MASK = "\uffff"
# Unmarked strings with a letter and a digit, whole and apart from known forms.
CANDIDATE = rf"(?<![A-Za-z0-9+/_{MASK}-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{{16,}}+(?!{MASK})"

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.05
LENGTH_CLASSES = (16, 24, 32, 48)
STEPS = 20  # p-values are counted in steps of 1/20

HEX_ALPHABET = "0123456789abcdef"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
# Adding to an array copies it, so the matches of a text are placed in parts of this many.
PART = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once for use at several places of ``body``."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column, found: Column, pattern: str) -> Column:
    """The text cut into what precedes each match of ``found`` (``gap``) and the match itself (``hit``, null at the end)."""
    return F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))


def _spans(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Start, kind, end (code points, end exclusive) and text of each match in ``found``."""

    def width(piece: Column) -> Column:
        return F.char_length(piece["gap"]) + F.coalesce(F.char_length(piece["hit"]), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + width(piece)
        span = F.struct((end - F.char_length(piece["hit"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["hit"].alias("value"))
        return F.when(piece["hit"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    def placed(part: Column, begin: Column) -> Column:
        return F.aggregate(part, F.struct(begin.alias("at"), none.alias("spans")), step, lambda state: state["spans"])

    def joined(parts: Column) -> Column:
        begins = F.aggregate(parts, F.array(F.lit(0)), lambda begins, part: F.concat(begins, F.array(F.aggregate(part, F.element_at(begins, -1), lambda at, piece: at + width(piece)))))
        return F.flatten(F.zip_with(parts, F.slice(begins, F.lit(1), F.size(parts)), placed))

    none = F.array().cast(_SPANS)
    parts = _let(_pieces(text, found, pattern), lambda x: F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / PART).cast("int")), lambda i: F.slice(x, i * PART + 1, F.lit(PART))))
    return F.when(F.size(found) > 0, _let(parts, joined)).otherwise(none)


def _masked(text: Column, pattern: str, counts: Callable[[Column], Column]) -> Column:
    """The text with ``MASK`` for each character of the matches for which ``counts`` holds."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def written(piece: Column) -> Column:
        hit = F.when(counts(piece["hit"]), F.repeat(F.lit(MASK), F.char_length(piece["hit"]))).otherwise(piece["hit"])
        return F.concat(piece["gap"], F.coalesce(hit, F.lit("")))

    return F.when(text.rlike(pattern), F.array_join(F.transform(_pieces(text, found, pattern), written), "")).otherwise(text)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (a logistic approximation, good to 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565988 * z * z * z))


def randomness(value: Column) -> Column:
    """The combined p-value of the three tests, over the alphabet that the string's encoding uses."""
    plain = F.translate(value, "-_", "+/")
    alphabet = (
        F.when(F.lower(plain).rlike("^[0-9a-f]+$") & (plain.isin(F.lower(plain), F.upper(plain))), F.lit(HEX_ALPHABET))
        .when(plain.rlike("^[A-Z2-7]+$"), F.lit(BASE32_ALPHABET))
        .otherwise(F.lit(BASE64_ALPHABET))
    )
    written = F.when(alphabet == HEX_ALPHABET, F.lower(plain)).otherwise(plain)

    def tests(x: Column) -> Column:
        places, n = x["places"], F.size(x["places"])
        evenness = F.aggregate(
            F.sequence(F.lit(0), F.lit(7)),
            F.lit(0.0),
            lambda total, cell: total + F.pow(F.size(F.filter(places, lambda p: F.floor(p * 8) == cell)) - n / 8, F.lit(2)) / (n / 8),
        )
        neighbours = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(neighbours, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
        product = F.aggregate(neighbours, F.lit(0.0), lambda total, p: total + (p["a"] - 0.5) * (p["b"] - 0.5))
        even_z = (F.pow(evenness / 7, F.lit(1 / 3)) - (1 - 2 / 63)) / (2 / 63) ** 0.5
        p_values = (
            _upper_tail(even_z),
            2 * _upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)),
            2 * _upper_tail(F.abs(product * 12) / F.sqrt((n - 1).cast("double"))),
        )
        half = -sum((F.ln(F.greatest(p, F.lit(1e-12))) for p in p_values), F.lit(0.0))
        return F.exp(-half) * (1 + half + half * half / 2)

    symbols = F.filter(F.split(written, ""), lambda c: c != "")
    places = F.transform(symbols, lambda c: (F.instr(alphabet, c) - 0.5) / F.char_length(alphabet))
    return F.transform(F.array(F.struct(places.alias("places"))), tests)[0]


def _length_class(span: Column) -> Column:
    length = span["end"] - span["start"]
    return sum(((length >= least).cast("int") for least in LENGTH_CLASSES), F.lit(0))


def _lowest_p_values(judged: DataFrame) -> dict[int, float]:
    """For each class of length, the lowest p-value to report. There are a handful of classes and ``STEPS`` counts in each."""
    strings = judged.select(F.explode("judged").alias("c")).select(_length_class(F.col("c")).alias("size"), F.least(F.floor(F.col("c.p") * STEPS), F.lit(STEPS - 1)).alias("step"), "c.string").distinct()
    counts = strings.groupBy("size", "step").count()
    seen: dict[int, dict[int, int]] = {}
    for size, step, n in counts.collect():
        seen.setdefault(size, {})[step] = n
    lowest = {}
    for size, steps in seen.items():
        keys = 2 * sum(n for step, n in steps.items() if step >= STEPS // 2)
        for step in range(STEPS // 2 + 1):
            reported = sum(n for s, n in steps.items() if s >= step)
            if reported - keys * (1 - step / STEPS) <= FALSE_SHARE * reported:
                lowest[size] = step / STEPS
                break
    return lowest


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key and ``secrets``, an array of (start, kind, end) sorted by start, then kind.

    ``kind`` indexes ``KINDS``. Places are code points, end exclusive. Unmarked strings are
    reported only where no known form is. Null and empty texts have no secrets; repeated rows
    are judged alike.
    """
    def is_assigned(hit: Column) -> Column:
        return F.char_length(F.regexp_extract(hit, ASSIGN, 1)) >= MIN_ASSIGNED

    def is_access(hit: Column) -> Column:
        return F.char_length(hit) >= MIN_ACCESS

    long_hex = HEX.replace("+", f"{{{MIN_HEX},}}")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Each step is a column of its own, so that it is computed once.
    masked = rows.withColumn("rest", _masked(F.col("text"), ASSIGN, is_assigned))
    masked = masked.withColumn("rest", _masked(F.col("rest"), ACCESS, is_access))
    masked = masked.withColumn("rest", _masked(F.col("rest"), long_hex, lambda hit: F.lit(True)))
    patterns = {"assign": ("text", ASSIGN), "access": ("text", ACCESS), "hex": ("text", long_hex), "random": ("rest", CANDIDATE)}
    found = masked.select("*", *(F.regexp_extract_all(c, F.lit(p), F.lit(0)).alias(k) for k, (c, p) in patterns.items()))
    spans = found.select("key", *(_spans(F.col(c), F.col(k), p, KINDS.index(k)).alias(k) for k, (c, p) in patterns.items()))
    known = F.concat(F.filter("assign", lambda s: is_assigned(s["value"])), F.filter("access", lambda s: is_access(s["value"])), F.col("hex"))
    judged = stage_table(
        spans.select(
            "key",
            F.transform(known, lambda s: s.dropFields("value")).alias("known"),
            F.transform("random", lambda s: F.struct(s["start"], s["kind"], s["end"], randomness(s["value"]).alias("p"), F.xxhash64(s["value"]).alias("string"))).alias("judged"),
        ),
        "secrets",
    )
    lowest = _lowest_p_values(judged)
    limits = F.create_map(*(F.lit(x) for pair in lowest.items() for x in pair)) if lowest else F.create_map(F.lit(0), F.lit(0.0))
    random = F.filter("judged", lambda s: s["p"] >= F.coalesce(limits[_length_class(s)], F.lit(2.0)))
    return judged.select(
        F.col("key").alias(key),
        F.array_sort(F.concat("known", F.transform(random, lambda s: s.dropFields("p", "string")))).alias("secrets"),
    )


def span_text(secrets: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
