"""Hard negatives against a full sort of all items per anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlake.llm.hard_negatives import MAX_SCORE, integer_products, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label string, score string, id string"


@pytest.mark.parametrize("largest, width", [(3, 2), (256, 64), (30000, 200), (1400000, 64)])
def test_products_are_exact(largest, width):
    draw = np.random.default_rng(1)
    left, right = (draw.integers(-largest, largest + 1, (n, width)) for n in (20, 300))
    bound = int(max((m**2).sum(axis=1).max() for m in (left, right))) + 1
    assert bound <= MAX_SCORE
    assert (integer_products(left, right, bound) == left @ right.T).all()


def test_negatives_equal_a_full_sort(spark):
    draw = random.Random(4)
    # Few different components, so that many scores are equal.
    rows = [(i, [draw.choice([-0.5, 0.25, 1.0]) for _ in range(4)], draw.choice("abc")) for i in range(300)]
    odd = [(300, None, "a"), (310, [1.0, None, 1.0, 1.0], "a"), (320, [1.0, math.nan, 1.0, 1.0], "b"), (330, [math.inf] * 4, "b"), (340, [1.0] * 4, None), (350, [], "b"), (361, [1.0], "c"), (None, [0.25] * 4, "c")]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(5)
    usable = [(i, np.floor(np.array([*v, 0, 0, 0, 0][:4]) * 256).astype(int), label) for i, v, label in [*rows, *odd[5:7]]]
    expected = set()
    for a, vector, label in usable:
        if a % 10 == 0:
            ranked = sorted((-int(vector @ v), i, other) for i, v, other in usable)
            for p, positive in [(-s, i) for s, i, other in ranked if other == label and i != a][:5]:
                rivals = [(-s, i) for s, i, other in ranked if other != label and 80 * p <= -100 * s <= 100 * p][:5]
                expected |= {(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(rivals)}
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_too_long_vectors_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1e30], "a", "x", "y")], SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        mine_hard_negatives(vectors, F.lit(True))
