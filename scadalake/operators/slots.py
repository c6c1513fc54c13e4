"""Readings on a regular grid of ten-minute slots, and what the grid makes comparable.

A slot lasts from a full ten minutes up to the next, end excluded. Loggers
write at different moments, but within a slot turbines can be compared with
each other and a turbine's gaps can be seen. Readings without a date and time
of day belong to no slot. Slots are numbered by their start in seconds since
1970, with the written clock read as UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.config import POWER_OUTPUT, READING_COLUMNS, TIMESTAMP, TURBINE_ID, VALID_RANGES
from scadalake.functions.dates import wall_clock
from scadalake.operators import cleaning
from scadalake.operators.fleet import counting_turbines, turbine_outages
from scadalake.operators.shares import dealt

SLOT_SECONDS = 600
_DAY_SECONDS = 86_400
_EARTH_KM = 6_371.0
# Widths of the search cells in km. No two places on Earth are further apart than the last.
_SEARCH_KM = (10, 80, 640, 12_743)
# So many turbines may share the cell of one on average where the search begins.
_CELL_TURBINES = 32


def with_slot(readings: DataFrame) -> DataFrame:
    """The readings that have a time, with the start of their slot."""
    # A column of its own, so that the text is read once for both uses.
    timed = readings.withColumn("at", wall_clock()).where("at IS NOT NULL")
    return timed.withColumn("slot", F.col("at") - F.col("at") % SLOT_SECONDS).drop("at")


def _valid(measure: str) -> Column:
    """A measure where it lies in its valid range, else NULL."""
    return F.when(F.col(measure).between(*VALID_RANGES[measure]), F.col(measure))


def ten_minute_series(readings: DataFrame, longest_gap: int = 3_600) -> DataFrame:
    """Mean wind speed and power per turbine and slot, with short gaps filled.

    Where a measure has no valid value, it lies on the straight line between
    the slots before and after that have one, if those start at most
    ``longest_gap`` seconds apart. Copies of a reading count once. Readings are
    averaged before they are put in order, so a busy logger adds no more rows
    than any other.
    """
    measures = ("wind_speed", POWER_OUTPUT)
    timed = dealt(with_slot(readings), readings.count(), TURBINE_ID, "slot")
    distinct = cleaning.deduplicate(timed, (*READING_COLUMNS, "slot"))
    slots = distinct.groupBy(TURBINE_ID, "slot").agg(F.count("*").alias("readings"), *(F.avg(_valid(m)).alias(m) for m in measures))
    slots = storage.materialize(slots, "slots")
    parts = [slots.select(TURBINE_ID, "slot", "readings"), *(_without_gaps(slots, m, longest_gap) for m in measures)]
    series = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    whole = dealt(series, len(parts) * slots.count(), TURBINE_ID, "slot").groupBy(TURBINE_ID, "slot").agg(
        F.coalesce(F.max("readings"), F.lit(0).cast("long")).alias("readings"),
        *(F.max(m).alias(m) for m in measures),
        F.coalesce(F.max(f"{POWER_OUTPUT}_filled"), F.lit(False)).alias("power_filled"),
    )
    return whole.where(F.coalesce(*measures).isNotNull()).select(
        TURBINE_ID, F.timestamp_seconds("slot").alias("slot_start"), "readings", *measures, "power_filled"
    )


def _without_gaps(slots: DataFrame, measure: str, longest_gap: int) -> DataFrame:
    """The slots in which a measure has a value or gets one from the line between its neighbours."""
    after = Window.partitionBy(TURBINE_ID).orderBy("slot")
    known = slots.where(F.col(measure).isNotNull()).select(
        TURBINE_ID, "slot", measure, F.lead("slot").over(after).alias("next_slot"), F.lead(measure).over(after).alias("next_value")
    )
    gap = F.col("next_slot") - F.col("slot")
    ahead = F.when(gap <= longest_gap, gap - SLOT_SECONDS).otherwise(0)
    steps = known.withColumn("ahead", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(ahead, F.lit(0)), F.lit(SLOT_SECONDS).cast("long"))))
    on_line = F.col(measure) + (F.col("next_value") - F.col(measure)) * F.col("ahead") / gap
    return steps.select(
        TURBINE_ID,
        (F.col("slot") + F.col("ahead")).alias("slot"),
        F.when(F.col("ahead") == 0, F.col(measure)).otherwise(on_line).alias(measure),
        (F.col("ahead") > 0).alias(f"{measure}_filled"),
    )


def outage_losses(distinct: DataFrame, turbines: DataFrame, ratings: DataFrame) -> DataFrame:
    """The energy each outage cost, judged by the other turbines of the wind farm.

    A turbine's load is its power as a share of its rated power. The silent
    turbine would have run at the mean load of its site over the slots that lie
    within the outage. Whole days of an outage use the site's daily sums, so a
    long outage meets one row a day and the slots of its first and last day.
    """
    counting = storage.materialize(counting_turbines(turbines, ratings).withColumnRenamed("turbine_id", "counting"), "counting-turbines")
    own = F.col(TURBINE_ID).cast("long") == F.col("counting")
    power = with_slot(distinct).groupBy(TURBINE_ID, "slot").agg(F.avg(_valid(POWER_OUTPUT)).alias("power")).where("power IS NOT NULL")
    loads = power.join(counting, own).groupBy("site_id", "slot").agg(F.avg(F.col("power") / F.col("rated_power")).alias("load"))
    loads = storage.materialize(loads.withColumn("day", F.floor(F.col("slot") / _DAY_SECONDS)), "site-loads")
    days = loads.groupBy("site_id", "day").agg(F.count("*").alias("slots"), F.sum("load").alias("load"))

    outages = turbine_outages(distinct).join(counting, own)
    outages = outages.withColumns({"begin": F.unix_seconds("outage_start"), "end": F.unix_seconds("outage_end")})
    outages = storage.materialize(outages.drop("counting"), "outages")
    key = [TURBINE_ID, "begin"]
    first, last = (F.floor(F.col(x) / _DAY_SECONDS) for x in ("begin", "end"))
    touched = outages.select(*key, "end", "site_id", F.explode(F.sequence(first, last)).alias("day"))
    # A day counts as a whole if its first slot starts after the outage does and its last one ends in time.
    whole = (F.col("day") * _DAY_SECONDS > F.col("begin")) & ((F.col("day") + 1) * _DAY_SECONDS <= F.col("end"))
    inside = (F.col("slot") > F.col("begin")) & (F.col("slot") + SLOT_SECONDS <= F.col("end"))
    in_part = touched.where(~whole).join(loads, ["site_id", "day"]).where(inside).select(*key, F.lit(1).cast("long").alias("slots"), "load")
    met = touched.where(whole).join(days, ["site_id", "day"]).select(*key, "slots", "load").unionByName(in_part)
    met = met.groupBy(*key).agg(F.sum("slots").alias("slots"), F.sum("load").alias("load"))
    expected = F.col("load") / F.col("slots")
    return outages.join(met, key, "left").select(
        TURBINE_ID,
        "outage_start",
        "outage_end",
        F.coalesce("slots", F.lit(0).cast("long")).alias("neighbour_slots"),
        expected.alias("expected_load"),
        (expected * F.col("rated_power") * F.col("outage_seconds") / 3_600).alias("lost_energy"),
    )


def speeds_from_neighbours(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Readings without a wind speed, with what the nearest turbine measured in the same slot.

    Only registered turbines take part. Places are cut into cubes, in which a
    turbine looks around itself: first in the largest that hold few turbines, then
    in ever larger ones for those slots in which nobody near enough has measured.
    So hardly any distance between far turbines is worked out, and none is left
    out that could be the smallest. Most slots are answered by the first search;
    the others only read what was measured in slots that are still open. Equally
    near turbines give in the order of their ids. Copies of a reading count once.
    """
    places = storage.materialize(_places(turbines), "places")
    timed = with_slot(readings).join(turbines.select(F.col("turbine_id").alias("registered")), F.col(TURBINE_ID).cast("long") == F.col("registered"), "left_semi")
    columns = (*READING_COLUMNS, "slot")
    missing = F.col("wind_speed").isNull() | F.isnan("wind_speed")
    distinct = cleaning.deduplicate(dealt(timed, readings.count(), TURBINE_ID, "slot"), columns)
    speeds = distinct.groupBy(TURBINE_ID, "slot").agg(F.avg(_valid("wind_speed")).alias("speed"), F.bool_or(missing).alias("asks"))
    speeds = storage.materialize(speeds.join(places, F.col(TURBINE_ID).cast("long") == F.col("id")).drop(TURBINE_ID), "speeds")
    donors = speeds.where("speed IS NOT NULL").drop("asks")
    open_slots = speeds.where("asks").drop("asks", "speed")
    found = []
    for width in _search_widths(places):
        if found:
            open_slots = storage.materialize(open_slots.join(found[-1], ["id", "slot"], "left_anti"), "open-slots")
            donors = donors.join(storage.materialize(open_slots.select("slot").distinct(), "open-times"), "slot", "left_semi")
        taken = storage.materialize(places.select(*_cell(width)).distinct(), "cells")
        found.append(storage.materialize(_nearest(open_slots, donors, taken, width), "nearest"))
    unmeasured = cleaning.deduplicate(timed.where(missing), columns)
    answers = reduce(DataFrame.unionByName, found).withColumnRenamed("id", "asking")
    asked = (F.col(TURBINE_ID).cast("long") == F.col("asking")) & (unmeasured["slot"] == answers["slot"])
    return unmeasured.join(answers, asked, "left").select(
        TIMESTAMP,
        TURBINE_ID,
        "wind_direction",
        POWER_OUTPUT,
        F.col("nearest.donor_id").alias("donor_id"),
        F.col("nearest.km").alias("distance_km"),
        F.col("nearest.speed").alias("wind_speed"),
    )


def _places(turbines: DataFrame) -> DataFrame:
    """Where each turbine stands: angles in radians, and km from the Earth's centre along three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return turbines.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col("turbine_id").cast("long").alias("id"),
        lat.alias("lat"),
        lon.alias("lon"),
        (_EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (_EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (_EARTH_KM * F.sin(lat)).alias("z"),
    )


def _cell(width: float) -> list[Column]:
    """The cube of ``width`` km in which a place lies."""
    return [F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in "xyz"]


def _search_widths(places: DataFrame) -> tuple[int, ...]:
    """The widths to search with: from the largest whose cells hold few turbines upwards."""
    sizes = [F.struct(F.lit(width).alias("width"), *_cell(width)) for width in _SEARCH_KM]
    cells = places.select(F.explode(F.array(*sizes)).alias("cell")).groupBy("cell").count()
    shared = cells.groupBy("cell.width").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("turbines"))
    few = [row.width for row in shared.where(F.col("turbines") <= _CELL_TURBINES).collect()]
    return tuple(width for width in _SEARCH_KM if width >= max(few, default=0))


def _nearest(asking: DataFrame, donors: DataFrame, taken: DataFrame, width: float) -> DataFrame:
    """The nearest donor of each asking turbine and slot, where one stands within ``width`` km.

    ``taken`` lists the cells that hold a turbine.

    A straight line through the Earth is never longer than the way over the
    ground, so whoever is near enough stands in the same cube or one beside it.
    """
    cell = {axis: F.floor(F.col(axis) / width) for axis in "xyz"}
    around = F.array(*(F.struct(*((cell[axis] + step).alias(f"c{axis}") for axis, step in zip("xyz", steps))) for steps in _BESIDE))
    here = asking.select("id", "slot", "lat", "lon", F.explode(around).alias("cell")).select("*", "cell.*").drop("cell")
    here = here.join(taken, ["cx", "cy", "cz"], "left_semi")
    there = donors.select(
        F.col("id").alias("donor_id"), "slot", "speed", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *_cell(width)
    )
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    km = 2 * _EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))
    pairs = here.join(there, ["slot", "cx", "cy", "cz"]).where("id <> donor_id").withColumn("km", km)
    last = width == _SEARCH_KM[-1]
    return pairs.where(F.lit(last) | (F.col("km") <= width)).groupBy("id", "slot").agg(F.min(F.struct("km", "donor_id", "speed")).alias("nearest"))


_BESIDE = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
