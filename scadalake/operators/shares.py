"""How rows are dealt to tasks before they are grouped."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# So many rows fit a task with ease, whatever it keeps of each.
_ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks so many rows call for."""
    return math.ceil(rows / _ROWS_PER_TASK)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to as many tasks as that calls for.

    The shares of a shuffle are a fixed number, and Spark merges them by their
    compressed size. Repetitive rows get small, so a task would have to group
    the more of them the larger the table is.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, tasks_for(rows))
    return df.repartition(tasks, *keys)
