"""Hand-worked values: start/stop vectors, clock and day boundaries, servo signals, threshold tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hydrotel.functions import signals as sig
from hydrotel.functions.clock import epoch_seconds, matrix_file_name, reaches_cutoff, shift_clock
from hydrotel.operators import fatigue as fat

NAN = float("nan")
START = dt.datetime(2024, 1, 2, 4, 0, 0)
SCHEMA = ("unit string, recording_id long, seq long, recorded_at timestamp_ntz, "
          "Velocidad double, Frecuencia double")


def _day(spark, frequency, speed=None):
    """One unit-day made up for the test, 100 ms apart; speed follows a pattern of its own."""
    speed = speed if speed is not None else [0.0] * len(frequency)
    rows = [("05", 1, i, START + dt.timedelta(milliseconds=100 * i), s, f)
            for i, (f, s) in enumerate(zip(frequency, speed))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("recorded,plant,epoch,closes,name", [
    (dt.datetime(2024, 1, 2, 2, 59, 58, 900000), dt.datetime(2024, 1, 1, 23, 59, 58, 900000), 1704153598.9, False,
     "2024.01.01-u05.mat"),
    (dt.datetime(2024, 1, 2, 2, 59, 59), dt.datetime(2024, 1, 1, 23, 59, 59), 1704153599.0, True, "2024.01.01-u05.mat"),
    (dt.datetime(2024, 1, 2, 2, 59, 59, 900000), dt.datetime(2024, 1, 1, 23, 59, 59, 900000), 1704153599.9, True,
     "2024.01.01-u05.mat"),
    (dt.datetime(2024, 1, 2, 3, 0, 0), dt.datetime(2024, 1, 2, 0, 0, 0), 1704153600.0, False, "2024.01.02-u05.mat"),
])
def test_clock_day_and_file_name(spark, recorded, plant, epoch, closes, name):
    df = spark.createDataFrame([("05", recorded)], "unit string, recorded_at timestamp_ntz")
    t = shift_clock("recorded_at")
    r = df.select(t.alias("t"), epoch_seconds(t).alias("e"), reaches_cutoff(t).alias("c"),
                  matrix_file_name(F.to_date(t), "unit").alias("n")).first()
    assert (r.t, r.c, r.n) == (plant, closes, name)
    assert abs(r.e - epoch) < 1e-6


@pytest.mark.parametrize("opening,closing,force,dp,outside", [
    (20, 20, 140.966329, 0, False), (20, 20.5, 158.883505, 0.5, True), (20.5, 20, 126.573310, -0.5, True),
    (0, 0.45, 16.125459, 0.45, False), (30, 20, -146.894036, -10, True),
])
def test_servo_signals(spark, opening, closing, force, dp, outside):
    df = spark.createDataFrame([(float(opening), float(closing))], "o double, c double")
    r = df.select(sig.hydraulic_force("o", "c").alias("f"), sig.pressure_delta("o", "c").alias("d"),
                  sig.outside_limits(sig.pressure_delta("o", "c")).alias("x")).first()
    assert abs(r.f - force) < 5e-7 and abs(r.d - dp) < 1e-9 and r.x == outside


def test_blade_angle(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (100.0,)], "a double")
    assert [r.g for r in df.select(sig.blade_angle("a").alias("g")).collect()] == [0.0, 13.5, 27.0]


def _cycles(spark, values):
    rows = [("05", dt.date(2024, 1, 1), i + 1, c, r, m, ti, ts) for i, (c, r, m, ti, ts) in enumerate(values)]
    return spark.createDataFrame(rows, "unit string, day date, cycle_no long, Ciclos double, Rango double, "
                                       "Media double, ti double, ts double")


def test_threshold_tables_of_the_standard_example(spark):
    astm = [(0.5, 3, -0.5, 0.0, 0.1), (0.5, 4, -1, 0.1, 0.2), (1, 4, 1, 0.4, 0.5), (0.5, 8, 1, 0.2, 0.3),
            (0.5, 9, 0.5, 0.3, 0.6), (0.5, 8, 0, 0.6, 0.7), (0.5, 6, 1, 0.7, 0.8)]
    cycles = _cycles(spark, [tuple(float(x) for x in c) for c in astm])
    days = cycles.select("unit", "day").distinct()
    counts = {r.threshold: (r.n_cycles, r.n_rows, r.is_placeholder)
              for r in fat.threshold_counts(days, cycles).collect()}
    assert counts == {14.0: (0, 1, True), 10.5: (0, 1, True), 7.0: (3, 3, False)}
    tables = fat.threshold_tables(days, cycles).where("is_placeholder").collect()
    assert sorted(r.threshold for r in tables) == [10.5, 14.0]
    assert all((r.Ciclos, r.Rango, r.Media, r.ti, r.ts, r.deltaK) == (0.0,) * 6 for r in tables)


def test_threshold_bounds_are_inclusive(spark):
    values = [0.0, 7.0, 0.0, 10.5, 0.0, 14.0, 0.0]
    rows = [("05", 1, i, START + dt.timedelta(milliseconds=100 * i), 0.0, v / (1.7917176460887523 * 20.0))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "unit string, recording_id long, seq long, recorded_at timestamp_ntz, "
                                     "Pres_Abr_Alab double, Pres_Cerr_Alab double")
    cycles = fat.rainflow_cycles(df)
    days = fat.days_with_samples(df)
    counts = {r.threshold: r.n_cycles for r in fat.threshold_counts(days, cycles).collect()}
    assert counts == {14.0: 2, 10.5: 4, 7.0: 6}
