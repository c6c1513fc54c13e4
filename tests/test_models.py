"""Fits, scores, metrics and backtests of the models, compared with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from scadalake.operators.backtest import backtest
from scadalake.sources import READING_SCHEMA

COLUMNS = "month string, wind_speed double, wind_direction double, power_output double, label int"


def _least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y, rcond=None)[0]


def _newton(x, y):
    """The maximum-likelihood fit of a logistic model."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x, x.T @ (chance - y))
    return weights


@pytest.fixture(scope="module")
def readings():
    """Made-up readings of six months whose power curve shifts a little."""
    random = np.random.default_rng(5)
    month = np.sort(random.integers(1, 7, 900))
    speed, direction = random.uniform(0, 20, 900), random.uniform(0, 360, 900)
    power = np.maximum(0, 40 * speed + direction / 5 - 10 * month + random.normal(0, 80, 900))
    return month, np.column_stack([speed, direction]), power, (power < 100).astype(int)


def _table(spark, month, x, power, label):
    rows = [(f"2024{m:02d}", *map(float, own), float(p), int(y)) for m, own, p, y in zip(month, x, power, label)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def test_backtest_equals_separate_fits(spark, readings):
    month, x, power, label = readings
    found = {row.month: tuple(row)[1:] for row in backtest(_table(spark, *readings), "month", "label").collect()}
    assert sorted(found) == [f"2024{m:02d}" for m in range(2, 7)]
    for m in range(2, 7):
        train, test = month < m, month == m
        linear, logistic = _least_squares(x[train], power[train]), _newton(x[train], label[train])
        own = np.column_stack([x[test], np.ones(test.sum())])
        rmse = math.sqrt(np.mean((own @ linear - power[test]) ** 2))
        accuracy = np.mean((own @ logistic > 0) == (label[test] == 1))
        assert found[f"2024{m:02d}"] == (train.sum(), test.sum(), pytest.approx(rmse), pytest.approx(accuracy))


def test_backtest_without_a_unique_fit(spark):
    # All speeds are equal in the first month, and low power can be told from high power exactly.
    month = np.repeat([1, 2, 3], 20)
    x = np.column_stack([np.where(month == 1, 5, np.arange(60) % 9), np.arange(60)]).astype(float)
    power = np.where(np.arange(60) % 20 < 10, 50.0, 500.0)
    rows = sorted(map(tuple, backtest(_table(spark, month, x, power, power < 100), "month", "label").collect()))
    assert [row[:3] for row in rows] == [("202402", 20, 20), ("202403", 40, 20)]
    assert rows[0][3] is None and rows[1][3] > 0 and all(0 <= row[4] <= 1 for row in rows)
    assert backtest(_table(spark, month[:5], x[:5], power[:5], power[:5] < 100), "month", "label").collect() == []
