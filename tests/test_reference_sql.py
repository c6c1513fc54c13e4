"""Named queries against their reference SQL run on DuckDB.

Every query module keeps a ``<NAME>_SQL`` constant next to query ``name``;
both run over the same raw tables (the smallest scale and the ``odd`` copy
with NULLs, repeated rows and repeated keys) and must return the same
multiset of rows with the same column names.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from scadalake.config import ANOMALY_TABLE, DIM_TIME_TABLE, DIM_TURBINE_TABLE, SUMMARY_TABLE
from scadalake.plans import jobs, quality, silver
from scadalake.plans.data import readings
from scadalake.plans.sql_common import FILLED_CTES, date_key_sql, fence_ctes
from scadalake.sources import TableStore
from tests.conftest import close_rows
TABLES = ("turbine_readings", "reading_lines", "turbines", "turbine_ratings", "sites")


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_power_fenced_warehouse_equals_reference_tables(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    store = TableStore(spark, str(tmp_path / "tables"))
    fact = jobs.build_power_fenced_warehouse(readings(spark, data_dir), store).fact
    fences, silver = fence_ctes("filled", ["power_output"])
    key = date_key_sql("timestamp")
    ctes = f"WITH {FILLED_CTES}, {fences}, fact AS (SELECT turbine_id, wind_speed, wind_direction, power_output, timestamp, {key} AS date_key FROM {silver})"
    duck = _duck(data_dir)
    assert close_rows(fact.drop("record_sid").collect(), duck.sql(f"{ctes} SELECT * FROM fact").fetchall())
    members = {DIM_TIME_TABLE: f"SELECT DISTINCT {key} FROM filled", DIM_TURBINE_TABLE: "SELECT DISTINCT turbine_id FROM filled"}
    for table, sql in members.items():
        rows = store.read(table)
        assert close_rows(rows.select(rows.columns[0]).collect(), duck.sql(f"{ctes} {sql}").fetchall())
    summary = f"{ctes} SELECT turbine_id, date_key, min(power_output), max(power_output), avg(power_output) FROM fact GROUP BY ALL"
    assert close_rows(store.read(SUMMARY_TABLE).collect(), duck.sql(summary).fetchall())
    assert set(store.read(ANOMALY_TABLE).columns) > {"turbine_id", "date_key", "power_output"}
