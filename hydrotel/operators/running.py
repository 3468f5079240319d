"""Periods in which a unit ran without a break."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import epoch_seconds, shift_clock
from hydrotel.functions.signals import finite
from hydrotel.operators.samples import ORDER, distinct_samples

HOUR_SECONDS = 3600


def running_periods(samples: DataFrame, max_gap_seconds: float = 1.0) -> DataFrame:
    """Every longest stretch of samples above 0 Hz, each at most ``max_gap_seconds`` after the one before.

    Periods go on across recordings and midnight.  ``started`` and ``stopped`` tell
    whether a sample at exactly 0 Hz lies just before and just after; otherwise the
    period begins or ends where recording does.  Energy counts each sample's power
    until the next one.  Copies of a sample count once; those without a time or with a
    null, NaN or negative frequency are left out.

    A unit's history is one series, too long for one task.  So rows are compared within
    hours, where the samples just before and after the hour are at hand too, and one row
    per hour carries open periods to the next.
    """
    reach = math.ceil(max_gap_seconds)
    length = max(HOUR_SECONDS, 10 * reach)  # with long gaps too, few rows belong to two hours

    def hour_of(time: Column | str, shift: int = 0) -> Column:
        return F.floor((epoch_seconds(time) + shift) / length)

    rows = (samples.select("unit", "recording_id", "seq", shift_clock("recorded_at").alias("Time"),
                           F.col("Frecuencia").alias("_f"), finite("Potencia").alias("_p"))
            .where(F.col("unit").isNotNull() & F.col("Time").isNotNull() & ~F.isnan("_f") & (F.col("_f") >= 0))
            .withColumn("_hour", F.explode(F.sequence(hour_of("Time", -reach), hour_of("Time", reach)))))
    part = ["unit", "_hour"]
    hour, sample, place = Window.partitionBy(*part).orderBy(*ORDER), F.struct("Time", "_f"), F.struct(*ORDER)
    rows = distinct_samples(rows, part).withColumns({"_prev": F.lag(sample).over(hour), "_next": F.lead(sample).over(hour)})

    def seconds(earlier: str, later: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(1e6)

    def near(gap: Column, found: Column) -> Column:
        return F.coalesce((gap <= max_gap_seconds) & found, F.lit(False))

    back, ahead = seconds("_prev.Time", "Time"), seconds("Time", "_next.Time")
    goes_on = near(ahead, F.col("_next._f") > 0)
    rows = (rows.where((F.col("_f") > 0) & (hour_of("Time") == F.col("_hour")))
            .withColumn("_begin", F.when(~near(back, F.col("_prev._f") > 0), place))
            .withColumn("_started", near(back, F.col("_prev._f") == 0)).withColumn("_stopped", near(ahead, F.col("_next._f") == 0))
            .withColumn("_energy", F.when(goes_on, F.col("_p") * ahead / 3600)))
    # The begin of the period that is open when an hour starts lies in an earlier hour.
    opened = rows.groupBy(*part).agg(F.max("_begin").alias("_begun"))
    opened = opened.select(*part, F.last("_begun", ignorenulls=True).over(
        Window.partitionBy("unit").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    begin = F.coalesce(F.last("_begin", ignorenulls=True).over(hour.rowsBetween(Window.unboundedPreceding, 0)), F.col("_open"))
    return (rows.join(opened, part).withColumn("_period", begin)
            .groupBy("unit", "_period").agg(
                F.max("Time").alias("last_time"), F.count(F.lit(1)).alias("n_samples"),
                F.bool_or("_started").alias("started"), F.bool_or("_stopped").alias("stopped"),
                F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energy_mwh"), F.max("_p").alias("peak_mw"))
            .select("unit", "_period.recording_id", "_period.seq", F.col("_period.Time").alias("first_time"), "last_time",
                    "n_samples", "started", "stopped", "energy_mwh", "peak_mw"))
