"""Sample rows: plant time, day keys and the per-sample signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import shift_clock
from hydrotel.schema import CLOCK_SHIFT_HOURS

KEY = ("unit", "day")
# Order of samples within a day: time, then recording, then position in it.
ORDER = ("Time", "recording_id", "seq")


def with_plant_time(samples: DataFrame, shift_hours: int = CLOCK_SHIFT_HOURS) -> DataFrame:
    """Add ``Time`` (recorder time minus the clock shift) and its calendar ``day``.

    Rows without a recorder time get a null ``Time`` and a null ``day``.
    Rows of the stored day table already carry both, with ``day`` as a
    partition column; they are kept as stored, so that filters and joins on
    ``day`` prune partitions instead of scanning the whole table.
    """
    if "Time" in samples.columns and "day" in samples.columns:
        return samples
    return (samples
            .withColumn("Time", shift_clock("recorded_at", shift_hours))
            .withColumn("day", F.to_date("Time")))


def day_samples(samples: DataFrame, shift_hours: int = CLOCK_SHIFT_HOURS) -> DataFrame:
    """Samples that belong to a day: shifted, keyed by (unit, day), untimed rows dropped.

    Repeated rows are kept: every copy is a sample of its day.  Stored day
    tables hold timed rows only and are returned as they are, so a query on
    their (unit, day) partition columns reads no data column.
    """
    if "Time" in samples.columns and "day" in samples.columns:
        return samples
    return with_plant_time(samples, shift_hours).where(F.col("Time").isNotNull())


def distinct_samples(samples: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per (recording_id, seq); repeated rows are identical copies.

    Copies are few, so looking for them before the shuffle would only fill each
    task's memory with all the rows of its part of the files.

    ``within`` names columns by which the samples are compared in order afterwards.
    Copies are neighbours in that order, so they need no shuffle of their own.  The
    other columns break ties, so that every pass over the samples keeps the same copy.
    """
    if within:
        others = [c for c in samples.columns if c not in (*within, *ORDER)]
        order = Window.partitionBy(*within).orderBy(*ORDER, *others)
        placed = samples.withColumns({"_row": F.row_number().over(order), "_recording": F.lag("recording_id").over(order),
                                      "_seq": F.lag("seq").over(order)})
        return (placed.where("_row = 1 or not (_recording <=> recording_id and _seq <=> seq)")
                .drop("_row", "_recording", "_seq"))
    return samples.repartition("recording_id", "seq").dropDuplicates(["recording_id", "seq"])


# Earlier than any recorded day.  A key set filtered on it is unchanged, but
# Spark then treats the set as selective and prunes the partitions of a day
# table joined to it at run time (dynamic partition pruning).
EARLIEST_DAY = "0001-01-01"


def pruning_keys(days: DataFrame) -> DataFrame:
    """The (unit, day) keys of ``days``, marked so that joins to a day table prune its partitions."""
    return days.select(*KEY).where(F.col("day") >= F.lit(EARLIEST_DAY).cast("date"))
