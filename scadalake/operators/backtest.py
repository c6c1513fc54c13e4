"""Backtests of the power models: train on all earlier periods, predict the next one.

All periods are fitted together, so the number of passes over the rows doesn't
grow with the number of periods:

* The least-squares models come from one aggregation. Counts, means and
  covariances of each period are merged into those of all periods before it.
* The logistic models take Newton steps together. In one pass every task adds up
  the gradient and curvature of each model over the rows that the model may see.

Only these sums reach the driver: a few numbers for each period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.config import FEATURES, POWER_OUTPUT

_MAX_STEPS = 40
_CONVERGED = 1e-10
# Features are dependent if their covariance has an eigenvalue below this share of their scale.
_DEPENDENT = 1e-12


@dataclass
class _Moments:
    """Count, means and sums of centred products of some columns."""

    rows: float
    means: np.ndarray
    products: np.ndarray

    def merged(self, other: _Moments) -> _Moments:
        rows = self.rows + other.rows
        apart = other.means - self.means
        products = self.products + other.products + np.outer(apart, apart) * self.rows * other.rows / rows
        return _Moments(rows, self.means + apart * other.rows / rows, products)


def _moments_by_period(df: DataFrame, period: str, columns: list[str]) -> dict[str, _Moments]:
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = [F.covar_pop(columns[i], columns[j]) for i, j in pairs]
    result = {}
    for row in df.groupBy(period).agg(F.count("*"), *[F.avg(c) for c in columns], *sums).collect():
        name, rows, *numbers = row
        products = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, numbers[len(columns) :]):
            products[i, j] = products[j, i] = value * rows
        result[name] = _Moments(rows, np.array(numbers[: len(columns)]), products)
    return dict(sorted(result.items()))


def _least_squares(seen: _Moments) -> np.ndarray | None:
    """Coefficients and intercept for the last column; None if they aren't unique."""
    products, means = seen.products, seen.means
    scale = np.sqrt(np.diag(products)[:-1])
    if seen.rows < len(means) or not scale.all():
        return None
    correlation = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _DEPENDENT:
        return None
    slopes = np.linalg.solve(correlation, products[:-1, -1] / scale) / scale
    return np.append(slopes, means[-1] - slopes @ means[:-1])


def _logistic_sums(df: DataFrame, period: str, columns: list[str], weights: np.ndarray, centres: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Per model: loss, gradient and curvature over the rows of all periods before its own.

    Model k has the weights ``weights[k]`` for its standardised features and may
    see rows whose ``period`` number is at most k. Each has its own centre and scale.
    """
    size, models = weights.shape[1], len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, 1 + size + size * size))
        for batch in batches:
            number, *values, label = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            features = np.stack([value.astype(np.float64) for value in values], axis=1)
            for model in range(int(number.min(initial=models)), models):
                own = number <= model
                x = np.column_stack([(features[own] - centres[model]) / scales[model], np.ones(int(own.sum()))])
                score, y = x @ weights[model], label[own]
                chance = np.exp(-np.logaddexp(0, -score))
                curvature = (x * (chance * (1 - chance))[:, None]).T @ x
                total[model] += np.concatenate([[np.logaddexp(0, score).sum() - score @ y], x.T @ (chance - y), curvature.ravel()])
        yield pa.RecordBatch.from_pydict({"model": np.arange(models, dtype=np.int32), "sums": list(total)})

    parts = df.select(period, *columns).mapInArrow(add_up, "model int, sums array<double>")
    sums = parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total"))
    result = np.zeros((models, 1 + size + size * size))
    for model, place, value in sums.collect():
        result[model, place] = value
    return result


def _logistic_fits(df: DataFrame, period: str, columns: list[str], seen: list[_Moments]) -> np.ndarray:
    """Weights and intercept of each model, by Newton's method with halved steps where one overshoots.

    Where the labels can be separated no finite fit exists; such a model stops
    after a limited number of steps, and by then separates them.
    """
    size = len(columns) - 1
    centres = np.array([own.means[:size] for own in seen])
    scales = np.array([np.sqrt(np.diag(own.products)[:size] / own.rows) for own in seen])
    scales = np.where(scales > 0, scales, 1)
    best = np.zeros((len(seen), size + 1))
    step, loss = np.zeros_like(best), np.full(len(seen), np.inf)
    open_models = np.ones(len(seen), dtype=bool)
    for _ in range(_MAX_STEPS):
        sums = _logistic_sums(df, period, columns, best + step, centres, scales)
        better = sums[:, 0] <= loss + 1e-12 * np.abs(loss, where=np.isfinite(loss), out=np.zeros_like(loss))
        for model in np.flatnonzero(open_models):
            if not better[model]:
                step[model] /= 2
                continue
            gradient, curvature = sums[model, 1 : size + 2], sums[model, size + 2 :].reshape(size + 1, size + 1)
            gain = loss[model] - sums[model, 0]
            best[model], loss[model] = best[model] + step[model], sums[model, 0]
            step[model] = -np.linalg.lstsq(curvature, gradient, rcond=1e-12)[0]
            if np.abs(step[model]).max() < _CONVERGED or gain < _CONVERGED * loss[model] or loss[model] < _CONVERGED:
                open_models[model], step[model] = False, 0
        step[~open_models] = 0
        if not open_models.any():
            break
    slopes = best[:, :size] / scales
    return np.column_stack([slopes, best[:, size] - (slopes * centres).sum(axis=1)])


def backtest(df: DataFrame, period: str, label: str, features=FEATURES, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per period but the first: how well models of all earlier periods predict it.

    Columns: the period, ``train_rows``, ``test_rows``, ``rmse`` of the linear
    model of ``measure`` (NULL if its fit isn't unique), and ``accuracy`` of the
    logistic model of the 0/1 ``label``. Store ``df`` first: it is read several
    times. Rows need a period and finite numbers.
    """
    spark, columns = df.sparkSession, [*features, measure]
    moments = _moments_by_period(df, period, columns)
    names, seen = list(moments), []
    for own in list(moments.values())[:-1]:
        seen.append(seen[-1].merged(own) if seen else own)
    schema = f"`{period}` {df.schema[period].dataType.simpleString()}, train_rows long, test_rows long, rmse double, accuracy double"
    if not seen:
        return spark.createDataFrame([], schema)

    number = F.element_at(F.create_map(*[F.lit(x) for at, name in enumerate(names) for x in (name, at)]), F.col(period))
    numbered = df.select(number.alias("number"), *columns, F.col(label).cast("double").alias("label"))
    logistic = _logistic_fits(numbered.drop(measure), "number", [*features, "label"], seen)
    models = []
    for at, (own, weights) in enumerate(zip(seen, logistic.tolist())):
        linear = _least_squares(own)
        models.append((at + 1, names[at + 1], int(own.rows), None if linear is None else linear.tolist(), weights))
    models = spark.createDataFrame(models, f"number int, `{period}` {df.schema[period].dataType.simpleString()}, train_rows long, linear array<double>, logistic array<double>")

    def predicted(model: str):
        return sum((F.col(name) * F.col(model)[at] for at, name in enumerate(features)), F.col(model)[len(features)])

    # One row for each period.
    scored = numbered.join(F.broadcast(models), "number")
    hit = (predicted("logistic") > 0) == (F.col("label") == 1)
    error = predicted("linear") - F.col(measure)
    return scored.groupBy(period, "train_rows").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(hit.cast("double")).alias("accuracy")
    )
