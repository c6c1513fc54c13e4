"""Hand-sized cases of the reading rules: dates, CSV binding, checks,
filling, quartiles and fences."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scadalake.functions.dates import date_key
from scadalake.operators import cleaning, quality
from scadalake.operators.quantiles import exact_quantiles
from scadalake.sources.readings import READING_SCHEMA, read_readings_csv

NAN = float("nan")


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_keys_ignore_time_and_offset_and_reject_non_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    cases = {
        "2022-03-01 99:99:99": "20220301",
        "2022-3-1": "20220301",
        "2022-03": "20220301",
        "2022": "20220101",
        "2022-03-01T23:30:00-05:00": "20220301",
        "  2022-03-01 10:00:00 ": "20220301",
        "2024-03-01T23:30:00+01:00": "20240301",
        "2022-02-30 00:00:00": None,
        "01/03/2022 00:00": None,
        "junk": None,
        "N/A": None,
        "0000-00-00 00:00:00": None,
        "+2022-03-01": None,
        "20220-03-01": None,
        "2022-03-01x": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.k for r in df.select("t", date_key("t").alias("k")).collect()}
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == cases


def test_csv_binds_by_position_and_nulls_unparsable_values(spark, tmp_path):
    # Made-up landing files: one with a renamed, reordered header, one standard.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text(
        "power,speed,id,dir,ts\n"
        '"2024-01-01 00:00:00",1.0,abc,nan,NaN\n'
        "2024-01-01 00:10:00,7,Inf,-Inf,1e1\n"
        "2024-01-01 00:20:00,8,0x10\n"
        "2024-01-01 00:30:00,+9,1,2,3,extra\n"
        ",T-17,,5,6\n"
    )
    (tmp_path / "two.csv").write_text("timestamp,turbine_id,wind_speed,wind_direction,power_output\n2024-01-02,5,1,2,3\n")
    rows = read_readings_csv(spark, str(tmp_path)).collect()
    got = sorted((tuple(r) for r in rows), key=repr)

    def same(a, b):
        return all(
            (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)) or x == y
            for x, y in zip(a, b)
        )

    expected = sorted(
        [
            ("2024-01-01 00:00:00", None, None, None, NAN),
            ("2024-01-01 00:10:00", 7, float("inf"), float("-inf"), 10.0),
            ("2024-01-01 00:20:00", 8, None, None, None),
            ("2024-01-01 00:30:00", 9, 1.0, 2.0, 3.0),
            (None, None, None, 5.0, 6.0),
            ("2024-01-02", 5, 1.0, 2.0, 3.0),
        ],
        key=repr,
    )
    assert len(got) == len(expected)
    for g in got:
        assert any(same(g, e) for e in expected), g


def test_range_and_nan_checks_count_rows_not_cells(spark):
    df = readings(
        spark,
        [
            ("2024-01-01", 1, 101.0, 361.0, 10.0),  # two failures, one row
            ("2024-01-01", 1, 100.0, 360.0, 0.0),  # bounds are valid
            ("2024-01-01", 1, NAN, 10.0, 10.0),  # NaN is out of range and NaN
            ("2024-01-01", 1, None, 10.0, 10.0),  # NULL is neither
            ("2024-01-01", 1, None, None, 5000.0),
        ],
    )
    assert quality.range_counts(df).first().out_of_range_rows == 2
    assert quality.nan_counts(df).first().nan_rows == 1
    assert [tuple(r)[:3] for r in quality.out_of_range_rows(df).collect()].count(("2024-01-01", 1, 101.0)) == 1


def test_audit_counts_all_checks_in_one_pass_and_gate_stops_on_nulls(spark):
    df = readings(
        spark,
        [
            ("2024-01-01", 1, 1.0, 1.0, 1.0),
            ("2024-01-01", 1, 1.0, 1.0, 1.0),
            ("N/A", 1, 1.0, 1.0, 1.0),
            (None, None, 1.0, 1.0, None),  # three NULLs count once
            ("2024-01-01", 2, 1.0, 1.0, None),
        ],
    )
    result = quality.audit(df)
    assert result.failed_rows() == {
        "duplicates": 1,
        "critical_nulls": 2,
        "invalid_dates": 2,
        "out_of_range": 0,
        "nan_values": 0,
    }
    with pytest.raises(quality.ValidationError) as err:
        quality.validate(df)
    assert err.value.result.critical_nulls == 2
    assert [r.check for r in err.value.report.collect()] == [
        "duplicates",
        "critical_nulls",
        "invalid_dates",
        "out_of_range",
        "nan_values",
    ]


def _filled(spark, rows):
    return sorted(
        (tuple(r) for r in cleaning.filled_readings(readings(spark, rows)).collect()), key=lambda r: (r[0] or "")
    )


def test_fill_uses_mean_of_deduplicated_rows(spark):
    rows = [
        ("t1", 1, 10.0, 1.0, 1.0),
        ("t1", 1, 10.0, 1.0, 1.0),  # exact repeat, counted once
        ("t2", 1, 20.0, 1.0, 1.0),
        ("t3", 1, None, 1.0, 1.0),
    ]
    filled = _filled(spark, rows)
    assert [r[2] for r in filled] == [10.0, 20.0, 15.0]


def test_fill_is_nan_when_a_value_is_nan_and_null_when_none_exist(spark):
    rows = [
        ("a1", 1, 10.0, 350.0, 1.0),
        ("a2", 1, NAN, 10.0, 1.0),
        ("a3", 1, None, None, 1.0),
        ("b1", 2, None, 5.0, 1.0),
        ("b2", 2, None, 7.0, 1.0),
    ]
    filled = {r[0]: r for r in _filled(spark, rows)}
    assert math.isnan(filled["a3"][2])
    assert math.isnan(filled["a2"][2])  # NaN itself never changes
    assert filled["a3"][3] == 180.0  # plain arithmetic mean of directions
    assert filled["b1"][2] is None and filled["b2"][2] is None


def test_quartiles_use_the_rank_rule_without_nan(spark):
    df = readings(spark, [(str(i), 1, v, 1.0, 1.0) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, NAN, NAN, None])])
    result = exact_quantiles(df, "wind_speed", (0.25, 0.75))
    assert (result.n, result.values) == (4, (1.0, 3.0))


def test_fences_are_inclusive(spark):
    def kept(values):
        df = readings(spark, [(str(i), 1, v, 1.0, 1.0) for i, v in enumerate(values)])
        out, _ = cleaning.drop_outliers(df, ["wind_speed"])
        return sorted(r.wind_speed for r in out.collect())

    assert kept([1.0, 2.0, 3.0, 6.0]) == [1.0, 2.0, 3.0, 6.0]
    assert kept([1.0, 2.0, 3.0, 6.5]) == [1.0, 2.0, 3.0]
    assert kept([5.0, 5.0, 5.0, 5.0, 9.0]) == [5.0, 5.0, 5.0, 5.0]


def test_sequential_fences_differ_from_power_only(spark):
    speeds = [1, 2, 3, 4, 5, 6, 100, 200]
    powers = [10, 11, 12, 13, 14, 20, 30, 40]
    df = readings(spark, [(f"t{i}", 1, float(s), 90.0, float(p)) for i, (s, p) in enumerate(zip(speeds, powers))])
    sequential, _ = cleaning.clean(df)
    power_only, _ = cleaning.clean(df, fence_columns=["power_output"])
    assert sequential.count() == 5
    assert power_only.count() == 7


def test_deduplicate_keeps_conflicting_versions_and_is_idempotent(spark):
    rows = [
        ("2024-01-01 00:00:00", 1, 1.0, NAN, None),
        ("2024-01-01 00:00:00", 1, 1.0, NAN, None),
        ("2024-01-01 00:00:00", 1, 2.0, NAN, None),
        ("2024-01-01T00:00:00Z", 1, 1.0, NAN, None),
    ]
    once = cleaning.deduplicate(readings(spark, rows))
    assert once.count() == 3
    assert cleaning.deduplicate(once).count() == 3


def test_scorecard_groups_rows_without_date_per_turbine(spark):
    rows = [
        ("bad", 1, 1.0, 1.0, 1.0),
        ("bad", 1, 1.0, 1.0, 1.0),
        ("2024-01-01", 1, None, 400.0, 1.0),
    ]
    card = {r.date_key: r for r in quality.scorecard_by_day(readings(spark, rows)).collect()}
    assert card[None].total_rows == 2 and card[None].surplus_rows == 1
    assert card["20240101"].out_of_range_rows == 1 and card["20240101"].null_speed_rows == 1


def test_fill_keeps_turbine_without_values_null_then_fences_drop_it(spark):
    rows = [("x", 1, None, 1.0, 1.0), ("y", 2, 5.0, 1.0, 1.0), ("z", 2, 6.0, 1.0, 1.0)]
    silver, _ = cleaning.clean(readings(spark, rows))
    assert sorted(r.turbine_id for r in silver.collect()) == [2, 2]


def test_null_turbine_fills_from_its_own_group(spark):
    rows = [("x", None, None, 1.0, 1.0), ("y", None, 4.0, 1.0, 1.0), ("z", 1, 8.0, 1.0, 1.0)]
    filled = {r[0]: r for r in _filled(spark, rows)}
    assert filled["x"][2] == 4.0


def test_quality_predicates_are_never_null(spark):
    df = readings(spark, [(None, None, None, None, None)])
    from scadalake.functions.checks import any_nan, invalid_date, out_of_range

    row = df.select(out_of_range().alias("r"), any_nan().alias("n"), invalid_date().alias("d")).first()
    assert (row.r, row.n, row.d) == (False, False, True)
    assert df.select(F.lit(1)).count() == 1
