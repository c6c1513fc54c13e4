"""Joining rows to a per-group statistics table.

Per-group statistics (one row per turbine, say) are computed from the rows
themselves, so Spark can't know their size when it plans a join. They are
written as a small table first; Spark then chooses the join from the table's
real size, and adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake import storage


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: list[str] | tuple[str, ...],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``stats`` (unique on ``keys``), keeping ``rows``' columns first.

    With ``null_safe`` a NULL key matches a NULL key.
    """
    keys = list(keys)
    left = rows.alias("rows")
    right = storage.materialize(stats, "group-stats").alias("stats")
    if null_safe:
        cond = [F.col(f"rows.{k}").eqNullSafe(F.col(f"stats.{k}")) for k in keys]
    else:
        cond = [F.col(f"rows.{k}") == F.col(f"stats.{k}") for k in keys]
    extra = [c for c in stats.columns if c not in keys]
    return left.join(right, cond, how).select(
        *[F.col(f"rows.{c}") for c in rows.columns],
        *[F.col(f"stats.{c}") for c in extra],
    )
