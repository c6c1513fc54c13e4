"""Named queries on turbines and wind farms.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scadalake.operators import cleaning, fleet, slots
from scadalake.plans import data
from scadalake.plans.sql_common import event_date_sql, is_nan, with_fact


def turbine_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than an hour between a turbine's readings."""
    return fleet.turbine_outages(data.readings(spark, data_dir))


_CLOCK = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"
_HOUR, _MINUTE, _SECOND = (f"TRY_CAST(regexp_extract(timestamp, '{_CLOCK}', {part}) AS INTEGER)" for part in (1, 2, 3))

TURBINE_OUTAGES_SQL = f"""
WITH parts AS (
  SELECT DISTINCT turbine_id, {event_date_sql()} AS d, {_HOUR} AS h, {_MINUTE} AS m, {_SECOND} AS s FROM turbine_readings),
times AS (
  SELECT turbine_id, CAST(d AS TIMESTAMP) + to_seconds(h * 3600 + m * 60 + s) AS t
  FROM parts WHERE d IS NOT NULL AND h < 24 AND m < 60 AND s < 60),
gaps AS (SELECT turbine_id, lag(t) OVER (PARTITION BY turbine_id ORDER BY t) AS before, t FROM times)
SELECT turbine_id, before AS outage_start, t AS outage_end, CAST(epoch(t) - epoch(before) AS BIGINT) AS outage_seconds
FROM gaps WHERE epoch(t) - epoch(before) > 3600
"""


def capacity_factor_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy of each wind farm as a share of its rated power."""
    turbines, ratings = (data.table(spark, data_dir, name) for name in (data.TURBINES, data.RATINGS))
    return fleet.capacity_factors(data.fact_rows(spark, data_dir), turbines, ratings)


CAPACITY_FACTOR_BY_SITE_SQL = with_fact(
    """, counting AS (
  SELECT t.turbine_id, t.site_id, r.rated_power FROM turbines t JOIN turbine_ratings r ON t.turbine_id = r.turbine_id
  WHERE t.site_id IS NOT NULL AND r.rated_power > 0 AND r.rated_power < CAST('Infinity' AS DOUBLE)),
sites_rated AS (SELECT site_id, count(*) AS turbines, sum(rated_power) * 24 AS rated_energy FROM counting GROUP BY site_id),
days AS (SELECT turbine_id, date_key, avg(power_output) * 24 AS energy FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2),
produced AS (
  SELECT c.site_id, d.date_key, count(*) AS reporting_turbines, sum(d.energy) AS energy
  FROM days d JOIN counting c ON d.turbine_id = c.turbine_id GROUP BY 1, 2)
SELECT p.site_id, p.date_key, s.turbines, p.reporting_turbines, p.energy, s.rated_energy, p.energy / s.rated_energy AS capacity_factor
FROM produced p JOIN sites_rated s ON p.site_id = s.site_id"""
)


def wind_rose_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, share and mean wind speed per wind farm and direction."""
    return fleet.wind_roses(cleaning.deduplicate(data.readings(spark, data_dir)), data.table(spark, data_dir, data.TURBINES))


WIND_ROSE_BY_SITE_SQL = """
WITH d AS (SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings),
r AS (
  SELECT t.site_id, CAST(floor((wind_direction + 15) / 30) AS INTEGER) % 12 AS sector, wind_speed
  FROM d LEFT JOIN turbines t ON d.turbine_id = t.turbine_id
  WHERE wind_speed BETWEEN 0 AND 100 AND wind_direction BETWEEN 0 AND 360)
SELECT site_id, sector, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share, avg(wind_speed) AS avg_wind_speed
FROM r GROUP BY site_id, sector
"""


def ten_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed and power of each turbine every ten minutes, short gaps filled."""
    return slots.ten_minute_series(data.readings(spark, data_dir))


# Distinct readings with a time t and the start of their ten-minute slot.
_SLOTTED = f"""parts AS (
  SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output, {event_date_sql()} AS d, {_HOUR} AS h, {_MINUTE} AS m, {_SECOND} AS s
  FROM turbine_readings),
timed AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, CAST(d AS TIMESTAMP) + to_seconds(h * 3600 + m * 60 + s) AS t,
         CAST(d AS TIMESTAMP) + to_seconds(h * 3600 + m // 10 * 600) AS slot
  FROM parts WHERE d IS NOT NULL AND h < 24 AND m < 60 AND s < 60)"""


def _line_sql(measure: str) -> str:
    """A measure by turbine and slot of a full grid, on the line between its neighbours where it is missing."""
    last, following = (
        f"{pick}(CASE WHEN {measure} IS NOT NULL THEN {{v}} END IGNORE NULLS) OVER (PARTITION BY turbine_id ORDER BY slot ROWS BETWEEN {rows})"
        for pick, rows in (("last_value", "UNBOUNDED PRECEDING AND CURRENT ROW"), ("first_value", "CURRENT ROW AND UNBOUNDED FOLLOWING"))
    )
    t0, t1, v0, v1 = last.format(v="epoch(slot)"), following.format(v="epoch(slot)"), last.format(v=measure), following.format(v=measure)
    return f"CASE WHEN {measure} IS NOT NULL THEN {measure} WHEN {t1} - {t0} <= 3600 THEN {v0} + ({v1} - {v0}) * (epoch(slot) - {t0}) / ({t1} - {t0}) END"


TEN_MINUTE_SERIES_SQL = f"""
WITH {_SLOTTED},
means AS (
  SELECT turbine_id, slot, count(*) AS readings, avg(wind_speed) FILTER (wind_speed BETWEEN 0 AND 100) AS wind_speed,
         avg(power_output) FILTER (power_output BETWEEN 0 AND 5000) AS power_output
  FROM timed GROUP BY 1, 2),
grid AS (
  SELECT DISTINCT turbine_id, slot + to_seconds(600 * k) AS slot FROM means, range(0, 6) AS ahead(k)),
whole AS (SELECT turbine_id, slot, readings, wind_speed, power_output FROM grid LEFT JOIN means USING (turbine_id, slot)),
lined AS (
  SELECT turbine_id, slot, readings, power_output AS measured, {_line_sql("wind_speed")} AS speed, {_line_sql("power_output")} AS power FROM whole)
SELECT turbine_id, slot AS slot_start, COALESCE(readings, 0) AS readings, speed AS wind_speed, power AS power_output,
       power IS NOT NULL AND measured IS NULL AS power_filled
FROM lined WHERE speed IS NOT NULL OR power IS NOT NULL
"""


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each outage cost, at the load of the wind farm's other turbines."""
    turbines, ratings = (data.table(spark, data_dir, name) for name in (data.TURBINES, data.RATINGS))
    return slots.outage_losses(cleaning.deduplicate(data.readings(spark, data_dir)), turbines, ratings)


OUTAGE_ENERGY_LOSS_SQL = f"""
WITH {_SLOTTED},
counting AS (
  SELECT t.turbine_id, t.site_id, r.rated_power FROM turbines t JOIN turbine_ratings r ON t.turbine_id = r.turbine_id
  WHERE t.site_id IS NOT NULL AND r.rated_power > 0 AND r.rated_power < CAST('Infinity' AS DOUBLE)),
outages AS (
  SELECT turbine_id, before, t AS after FROM (
    SELECT turbine_id, lag(t) OVER (PARTITION BY turbine_id ORDER BY t) AS before, t FROM (SELECT DISTINCT turbine_id, t FROM timed))
  WHERE epoch(t) - epoch(before) > 3600),
own AS (
  SELECT c.site_id, slot, avg(power_output) / any_value(c.rated_power) AS own_load FROM timed JOIN counting c ON timed.turbine_id = c.turbine_id
  WHERE power_output BETWEEN 0 AND 5000 GROUP BY c.site_id, c.turbine_id, slot),
loads AS (SELECT site_id, slot, avg(own_load) AS site_load FROM own GROUP BY 1, 2)
SELECT o.turbine_id, before AS outage_start, after AS outage_end, count(l.slot) AS neighbour_slots, avg(site_load) AS expected_load,
       avg(site_load) * any_value(c.rated_power) * (epoch(after) - epoch(before)) / 3600 AS lost_energy
FROM outages o JOIN counting c ON o.turbine_id = c.turbine_id
LEFT JOIN loads l ON l.site_id = c.site_id AND l.slot > before AND l.slot + INTERVAL 10 MINUTE <= after
GROUP BY o.turbine_id, before, after
"""


def wind_speed_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing wind speeds, taken from the nearest turbine that measured at the time."""
    return slots.speeds_from_neighbours(data.readings(spark, data_dir), data.table(spark, data_dir, data.TURBINES))


WIND_SPEED_FROM_NEIGHBOURS_SQL = f"""
WITH {_SLOTTED},
rows_in AS (SELECT timed.*, latitude, longitude FROM timed JOIN turbines USING (turbine_id)),
donors AS (
  SELECT turbine_id, slot, any_value(latitude) AS latitude, any_value(longitude) AS longitude, avg(wind_speed) AS speed
  FROM rows_in WHERE wind_speed BETWEEN 0 AND 100 GROUP BY 1, 2),
asking AS (SELECT DISTINCT turbine_id, slot, latitude, longitude FROM rows_in WHERE wind_speed IS NULL OR {is_nan("wind_speed")}),
pairs AS (
  SELECT a.turbine_id, a.slot, d.turbine_id AS donor_id, d.speed, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(d.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - a.longitude) / 2), 2)))) AS km
  FROM asking a JOIN donors d ON a.slot = d.slot AND a.turbine_id <> d.turbine_id),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY turbine_id, slot ORDER BY km, donor_id) = 1)
SELECT r.timestamp, r.turbine_id, r.wind_direction, r.power_output, CAST(n.donor_id AS BIGINT) AS donor_id, n.km AS distance_km, n.speed AS wind_speed
FROM rows_in r LEFT JOIN nearest n ON r.turbine_id = n.turbine_id AND r.slot = n.slot
WHERE r.wind_speed IS NULL OR {is_nan("r.wind_speed")}
"""
