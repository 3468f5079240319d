"""Signals over months: rollups for plotting, and pressure drift at equal operating points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import shift_clock
from hydrotel.functions.signals import finite, pressure_delta
from hydrotel.operators.samples import KEY, day_samples, distinct_samples
from hydrotel.schema import ALABES_STEP, CHANNELS, POTENCIA_STEP
from hydrotel.sinks.files import save_table

LEVELS = ("minute", "hour", "day")


def _period(rows: DataFrame, level: str) -> DataFrame:
    """Rows that hold summaries of shorter periods, or single values, put together for each ``level``."""
    start = F.date_trunc(level, "period_start").cast("timestamp_ntz").alias("period_start")
    return rows.groupBy("unit", start, "channel").agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"))


def signal_rollups(samples: DataFrame, root: str) -> DataFrame:
    """Count, least, greatest and mean value of every channel for each minute, hour and day.

    Each level is a table of its own below ``root`` and is made from the one before,
    so samples are read once.  Copies of a sample count once; nulls, NaN and infinite
    values do not count, and a period without values has no row.
    """
    minute = F.date_trunc("minute", shift_clock("recorded_at")).cast("timestamp_ntz").alias("period_start")
    values = {c: finite(c) for c in CHANNELS}
    wide = distinct_samples(samples.where(F.col("recorded_at").isNotNull())).groupBy("unit", minute).agg(*[
        F.struct(F.lit(c).alias("channel"), F.count(v).alias("n_values"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"), F.sum(v).alias("total")).alias(c) for c, v in values.items()])
    rows = wide.select("unit", "period_start", F.inline(F.array(*CHANNELS))).where("n_values > 0")
    levels = []
    for level in LEVELS:
        rows = save_table(rows if level == "minute" else _period(rows, level), f"{root}/{level}")
        levels.append(rows.select("unit", F.lit(level).alias("level"), "period_start", "channel", "n_values", "min_value",
                                  "max_value", (F.col("total") / F.col("n_values")).alias("mean_value")))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def _step(value: str, width: float) -> Column:
    """The largest multiple of ``width`` that is not above the value."""
    below = F.floor(F.col(value) / width) * width
    return F.when(below > F.col(value), below - width).otherwise(below)


def pressure_drift(samples: DataFrame) -> DataFrame:
    """Per unit-day: mean blade pressure difference, and what earlier days had at the same operating points.

    An operating point is a step of power and of blade position.  A day's rows at a
    point that the unit never ran at before are counted but not compared.  Only sums
    per day and point are put in order, so a unit's samples are never in one task.
    """
    points = (day_samples(samples).select(*KEY, finite(pressure_delta()).alias("dp"), finite("Potencia").alias("power"), finite("Alabes").alias("blade"))
              .where("dp is not null and power is not null and blade is not null")
              .groupBy(*KEY, _step("power", POTENCIA_STEP).alias("power"), _step("blade", ALABES_STEP).alias("blade"))
              .agg(F.count("dp").alias("n"), F.sum("dp").alias("total")))
    earlier = Window.partitionBy("unit", "power", "blade").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    compared = points.withColumn("baseline", F.sum("total").over(earlier) / F.sum("n").over(earlier))
    known = F.col("baseline").isNotNull()
    n = F.sum(F.when(known, F.col("n")))
    return compared.groupBy(*KEY).agg(
        F.sum("n").alias("n_samples"), F.coalesce(n, F.lit(0)).alias("n_compared"),
        (F.sum(F.when(known, F.col("total"))) / n).alias("mean_dP"), (F.sum(F.col("n") * F.col("baseline")) / n).alias("expected_dP"))
