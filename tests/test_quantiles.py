"""Exact quantile selection against a brute-force sort."""

from __future__ import annotations

import math
import random

import pytest

from scadalake.operators.quantiles import exact_quantiles, target_rank


def brute_force(values, p):
    usable = sorted(v for v in values if v is not None and not math.isnan(v))
    if not usable:
        return None
    return usable[target_rank(p, len(usable)) - 1]


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double").repartition(3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_refinement_matches_sort_with_small_collect_limit(spark, seed):
    rng = random.Random(seed)
    values = [round(rng.gauss(0, 1000), rng.choice([0, 1, 3])) for _ in range(3000)]
    values += [0.0] * 50 + [-0.0] * 5 + [float("inf"), float("-inf")] * 3 + [None] * 7 + [float("nan")] * 4
    values += [1e-300, -1e-300, 1.7e308, -1.7e308]
    probabilities = (0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    # max_collect=8 forces several equal-width refinement passes.
    result = exact_quantiles(frame(spark, values), "x", probabilities, max_collect=8, buckets=4)
    usable = [v for v in values if v is not None and not math.isnan(v)]
    assert result.n == len(usable)
    assert result.rows == len(values)
    assert list(result.values) == [brute_force(values, p) for p in probabilities]


def test_heavy_repeated_value_and_tiny_inputs(spark):
    values = [7.0] * 500 + [1.0, 2.0, 9.0]
    assert exact_quantiles(frame(spark, values), "x").values == (7.0, 7.0)
    assert exact_quantiles(frame(spark, [3.0]), "x").values == (3.0, 3.0)
    empty = exact_quantiles(frame(spark, [None, float("nan")]), "x")
    assert (empty.n, empty.values) == (0, (None, None))


def test_infinities_count_as_values(spark):
    values = [float("-inf")] * 3 + [1.0]
    assert exact_quantiles(frame(spark, values), "x").values == (float("-inf"), float("-inf"))
