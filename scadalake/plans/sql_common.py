"""Shared fragments of the reference SQL that tests run on DuckDB.

Each named query may carry a SQL constant stating its result over the raw
tables registered as views (``turbine_readings``, ``turbines``, ``sites``,
``reading_lines``). The fragments below spell out the shared rules once: the
event date of a timestamp text, and the silver and fact layers as chained
CTEs. They are tests of the Spark plans, not part of them.
"""

from __future__ import annotations


def _on(template: str, column: str) -> str:
    return template.replace("@T", column)


# Event date of a timestamp text: a leading yyyy[-M[M][-d[d]]] followed by the
# end, a space or 'T', that names a real calendar date.
_EVENT_DATE = (
    "(CASE WHEN regexp_matches(trim(@T), '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T]|$)|$)|$)') "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', "
    "TRY_CAST(substr(trim(@T), 1, 4) AS INTEGER), "
    "COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(@T), '^[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1), "
    "COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(@T), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)"
    ") AS DATE) END)"
)


def event_date_sql(column: str = "timestamp") -> str:
    return _on(_EVENT_DATE, column)


def date_key_sql(column: str = "timestamp") -> str:
    return f"strftime({event_date_sql(column)}, '%Y%m%d')"


# Range and NaN tests of one reading (NaN compares above every number).
OUT_OF_RANGE_SQL = (
    "(COALESCE(wind_speed < 0 OR wind_speed > 100, false) "
    "OR COALESCE(wind_direction < 0 OR wind_direction > 360, false) "
    "OR COALESCE(power_output < 0 OR power_output > 5000, false))"
)


def is_nan(column: str) -> str:
    """NaN test. DuckDB folds ``isnan`` to false from Parquet column statistics,
    which leave NaN out, so the value is tested through its text instead."""
    return f"(CAST({column} AS VARCHAR) IN ('nan', '-nan'))"


ANY_NAN_SQL = (
    f"(COALESCE({is_nan('wind_speed')}, false) OR COALESCE({is_nan('wind_direction')}, false) "
    f"OR COALESCE({is_nan('power_output')}, false))"
)


def number(column: str) -> str:
    """The column with NaN turned into NULL, so aggregates skip it."""
    return f"(CASE WHEN {is_nan(column)} THEN NULL ELSE {column} END)"


def _fence(source: str, column: str, quartiles: str, out: str) -> str:
    v = number(column)
    return (
        f"{quartiles} AS (SELECT quantile_disc({v}, 0.25) AS q1, quantile_disc({v}, 0.75) AS q3 "
        f"FROM {source}),\n"
        f"{out} AS (SELECT {source}.* FROM {source}, {quartiles} "
        f"WHERE {column} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"
    )


# Deduplicated and filled readings.
FILLED_CTES = """dedup AS (
  SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings),
filled AS (
  SELECT timestamp, turbine_id,
         COALESCE(wind_speed, avg(wind_speed) OVER (PARTITION BY turbine_id)) AS wind_speed,
         COALESCE(wind_direction, avg(wind_direction) OVER (PARTITION BY turbine_id)) AS wind_direction,
         COALESCE(power_output, avg(power_output) OVER (PARTITION BY turbine_id)) AS power_output
  FROM dedup)"""

# The silver rows: sequential fences of speed, direction, power.
SILVER_CTES = ",\n".join(
    [
        FILLED_CTES,
        _fence("filled", "wind_speed", "qs", "fenced_speed"),
        _fence("fenced_speed", "wind_direction", "qd", "fenced_direction"),
        _fence("fenced_direction", "power_output", "qp", "silver"),
    ]
)

# Fact rows without record_sid.
FACT_CTES = (
    SILVER_CTES
    + ",\nfact AS (SELECT turbine_id, wind_speed, wind_direction, power_output, timestamp, "
    + date_key_sql("timestamp")
    + " AS date_key FROM silver)"
)


def with_fact(select: str) -> str:
    """A query over the ``fact`` CTE."""
    return f"WITH {FACT_CTES}\n{select}"


def with_silver(select: str) -> str:
    return f"WITH {SILVER_CTES}\n{select}"


def with_filled(select: str) -> str:
    return f"WITH {FILLED_CTES}\n{select}"


def fence_ctes(source: str, columns, prefix: str = "f") -> tuple[str, str]:
    """Sequential fence CTEs over ``source``; returns (ctes, final name)."""
    parts, current = [], source
    for i, column in enumerate(columns, start=1):
        out = f"{prefix}{i}"
        parts.append(_fence(current, column, f"{prefix}q{i}", out))
        current = out
    return ",\n".join(parts), current
