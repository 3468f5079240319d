"""Dead and stuck sensors: missing values and values that stand still, per unit-day and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import epoch_seconds
from hydrotel.functions.signals import finite_or_null
from hydrotel.operators.samples import KEY, day_samples
from hydrotel.schema import CHANNELS


def channel_health(samples: DataFrame) -> DataFrame:
    """Per unit-day and channel: samples, missing ones, least and greatest value, and the longest flat stretch.

    A flat stretch is a run of equal values within one recording and day; nulls and NaN
    are missing and do not end it.  Of equally long ones the earliest counts.  Copies of
    a sample count once.  All channels are followed in one pass over each recording's
    day, in place of a row for each channel and sample.
    """
    recording = Window.partitionBy("recording_id", *KEY).orderBy("seq")
    so_far, before = recording.rowsBetween(Window.unboundedPreceding, 0), recording.rowsBetween(Window.unboundedPreceding, -1)
    rows = (day_samples(samples).select(*KEY, "Time", "recording_id", "seq", *[finite_or_null(c).alias(c) for c in CHANNELS])
            .withColumn("_copy", F.lag("seq").over(recording).eqNullSafe(F.col("seq"))).where("not _copy"))
    # How many values came so far, and the last one before this row.
    rows = rows.select("*", *[F.count(c).over(so_far).alias(f"_n_{c}") for c in CHANNELS],
                       *[F.last(c, ignorenulls=True).over(before).alias(f"_p_{c}") for c in CHANNELS])

    def begin(c: str) -> Column:
        changed = F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        return F.last(F.when(changed, F.struct(F.col(f"_n_{c}").alias("n"), "Time")), ignorenulls=True).over(so_far)

    rows = rows.select("recording_id", *KEY, *CHANNELS, *[f"_n_{c}" for c in CHANNELS], *[begin(c).alias(f"_b_{c}") for c in CHANNELS])

    def summary(c: str) -> Column:
        length = F.col(f"_n_{c}") - F.col(f"_b_{c}.n") + 1
        stretch = F.struct(length.alias("length"), (-epoch_seconds(f"_b_{c}.Time")).alias("earliest"), F.col(f"_b_{c}.Time").alias("start"))
        return F.struct(F.lit(c).alias("channel"), F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col(c).isNull()).alias("n_missing"),
                        F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                        F.max(F.when(F.col(c).isNotNull(), stretch)).alias("flat")).alias(c)

    # The windows leave the rows grouped by recording and day.  Summing these up first takes one row at a time;
    # by unit and day all the widened rows would have to be sorted once more.
    parts = rows.groupBy("recording_id", *KEY).agg(*map(summary, CHANNELS)).select(*KEY, F.inline(F.array(*CHANNELS)))
    return (parts.groupBy(*KEY, "channel").agg(
                F.sum("n_samples").alias("n_samples"), F.sum("n_missing").alias("n_missing"),
                F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.max("flat").alias("flat"))
            .select(*KEY, "channel", "n_samples", "n_missing", "min_value", "max_value",
                    F.coalesce("flat.length", F.lit(0)).cast("long").alias("flat_samples"), F.col("flat.start").alias("flat_from")))
