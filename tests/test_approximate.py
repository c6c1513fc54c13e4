"""Approximate queries against their stated error bounds."""

from __future__ import annotations

import math

import duckdb

from scadalake.plans import quality, silver
from scadalake.plans.sql_common import date_key_sql, number


def _duck(folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW turbine_readings AS SELECT * FROM read_parquet('{folder}/turbine_readings.parquet')")
    return con


def test_approximate_daily_median_is_within_one_percent_rank(spark, small_dir):
    rows = quality.approx_daily_power_median(spark, small_dir).collect()
    con = _duck(small_dir)
    values = {}
    for turbine, key, power in con.sql(
        f"SELECT turbine_id, {date_key_sql()}, {number('power_output')} FROM turbine_readings"
    ).fetchall():
        if key is not None and power is not None:
            values.setdefault((turbine, key), []).append(power)
    assert len(rows) == len(values)
    for r in rows:
        group = values[(r.turbine_id, r.date_key)]
        n = len(group)
        assert r.rows == n
        rank = math.ceil(0.5 * n)
        smaller = sum(v < r.approx_median for v in group)
        at_most = sum(v <= r.approx_median for v in group)
        assert r.approx_median in group
        assert smaller <= rank - 1 + 0.01 * n and at_most >= rank - 0.01 * n


def test_approximate_quartiles_are_within_one_percent_rank(spark, small_dir):
    exact = {r.measure: r for r in silver.exact_quartiles(spark, small_dir).collect()}
    for r in silver.approx_quartiles(spark, small_dir).collect():
        assert r.n == exact[r.measure].n
        values = [
            v for (v,) in _duck(small_dir).sql(f"SELECT {r.measure} FROM turbine_readings").fetchall()
            if v is not None and not math.isnan(v)
        ]
        for p, q in ((0.25, r.approx_q1), (0.75, r.approx_q3)):
            rank = math.ceil(p * r.n)
            assert sum(v < q for v in values) <= rank - 1 + 0.01 * r.n
            assert sum(v <= q for v in values) >= rank - 0.01 * r.n


def test_approximate_distinct_turbines_within_five_percent(spark, small_dir):
    exact = dict(
        _duck(small_dir)
        .sql(
            f"SELECT k, count(DISTINCT turbine_id) FROM (SELECT {date_key_sql()} AS k, turbine_id FROM turbine_readings) "
            "WHERE k IS NOT NULL GROUP BY k"
        )
        .fetchall()
    )
    got = {r.date_key: r.approx_turbines for r in quality.approx_distinct_turbines_per_day(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
