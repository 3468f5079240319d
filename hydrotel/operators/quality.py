"""Data quality: recording checks, time channels, channel layout, day completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import reaches_cutoff
from hydrotel.operators.ordering import BLOCK, with_time_block
from hydrotel.operators.samples import KEY, ORDER, day_samples
from hydrotel.schema import CHANNELS, DAY_CUTOFF, TIME

UNEQUAL_LENGTHS = "unequal_channel_lengths"
NO_TIME_CHANNEL = "no_time_channel"
NO_VALID_TIME = "no_valid_time"


def accepts_time_channel(name) -> F.Column:
    """A channel is the time channel when named ``time`` or ``date...``, in any case."""
    low = F.lower(name)
    return F.coalesce((low == "time") | low.startswith("date"), F.lit(False))


def _canonical():
    return F.array(*[F.lit(c) for c in CHANNELS])


def recording_time_counts(samples: DataFrame) -> DataFrame:
    """Per recording: distinct sample positions with and without a recorder time.

    Repeated rows are copies of one (recording_id, seq) and count once.  Copies
    meet by a shuffle first, so that no task holds all positions of its part of the files.
    """
    per_seq = samples.repartition("recording_id", "seq").groupBy("recording_id", "seq").agg(
        F.max(F.col("recorded_at").isNotNull().cast("int")).alias("_timed"))
    return per_seq.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("_timed").cast("long").alias("parsed"),
        (F.count(F.lit(1)) - F.sum("_timed")).cast("long").alias("unparsed"),
    )


def validate_recordings(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """One outcome per recording: usable, or the first reason it is not.

    Only the first data group counts: the samples hold it, and a second
    group never makes a file bad.
    """
    counts = recording_time_counts(samples)
    r = recordings.select("recording_id", "unit", "channel_lengths", "time_channel")
    j = r.join(counts, "recording_id", "left")
    reason = (F.when(F.size(F.array_distinct("channel_lengths")) > 1, F.lit(UNEQUAL_LENGTHS))
              .when(F.col("time_channel").isNull(), F.lit(NO_TIME_CHANNEL))
              .when(F.coalesce(F.col("parsed"), F.lit(0)) == 0, F.lit(NO_VALID_TIME)))
    return j.select(
        "recording_id", "unit",
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def usable_recordings(recordings: DataFrame) -> DataFrame:
    """Recordings whose own metadata allows their samples: equal channel lengths, a time channel."""
    return recordings.where((F.size(F.array_distinct("channel_lengths")) <= 1)
                            & F.col("time_channel").isNotNull())


def parse_time_channels(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Per recording: its time channel as written, whether it is accepted, and how many times parse."""
    counts = recording_time_counts(samples)
    j = recordings.select("recording_id", "time_channel").join(counts, "recording_id", "left")
    return j.select(
        "recording_id",
        F.col("time_channel").alias("source_name"),
        accepts_time_channel(F.col("time_channel")).alias("accepted"),
        F.coalesce(F.col("parsed"), F.lit(0)).cast("long").alias("parsed"),
        F.coalesce(F.col("unparsed"), F.lit(0)).cast("long").alias("unparsed"),
    )


def conform_channels(recordings: DataFrame) -> DataFrame:
    """Per recording: its columns as stored - Time, canonical channels in order, extras in file order.

    Channels are read by name afterwards, so a missing channel is a null
    column instead of shifting the channels after it.
    """
    names = F.col("channel_names")
    canonical = _canonical()
    present = F.filter(canonical, lambda c: F.array_contains(names, c))
    missing = F.filter(canonical, lambda c: ~F.array_contains(names, c))
    extras = F.filter(names, lambda c: ~F.array_contains(canonical, c) & ~c.eqNullSafe(F.col("time_channel")))
    time_part = F.when(F.col("time_channel").isNotNull(), F.array(F.lit(TIME))).otherwise(F.array().cast("array<string>"))
    return recordings.select(
        "recording_id",
        F.concat(time_part, present, extras).alias("columns"),
        missing.alias("missing"),
    )


def valid_time_sources(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Recordings with a time channel and at least one parseable time; partly bad ones pass."""
    counts = recording_time_counts(samples).where(F.col("parsed") > 0)
    r = recordings.where(F.col("time_channel").isNotNull()).select("recording_id", "unit")
    return r.join(counts, "recording_id").select("recording_id", "unit", F.col("parsed").alias("n_valid"))


def day_completeness(samples: DataFrame, cutoff: str = DAY_CUTOFF) -> DataFrame:
    """Per unit-day: sample count, first and last time, and whether the last time reaches the cutoff.

    Gaps and the start of the day are not looked at.
    """
    d = day_samples(samples).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )
    return d.withColumn("is_complete", reaches_cutoff("last_time", cutoff))


def exportable_days(samples: DataFrame, include_incomplete: bool = False, cutoff: str = DAY_CUTOFF) -> DataFrame:
    """Unit-days that may be exported: complete ones, or all when incomplete ones are asked for."""
    d = day_completeness(samples, cutoff).select(*KEY, "is_complete")
    return d if include_incomplete else d.where("is_complete")


def missing_channels(samples: DataFrame) -> DataFrame:
    """Per unit-day, each canonical channel with no value at all that day (NaN is a value)."""
    counts = day_samples(samples).groupBy(*KEY).agg(*[F.count(c).alias(c) for c in CHANNELS])
    long = counts.unpivot(list(KEY), list(CHANNELS), "channel", "n")
    return long.where(F.col("n") == 0).select(*KEY, "channel")


def consolidate_days(samples: DataFrame) -> DataFrame:
    """Per (unit, day, recording): rows that day and their time span.

    A recording crossing midnight appears once for each day it touches.
    """
    return day_samples(samples).groupBy(*KEY, "recording_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


def quarantine_recordings(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Recordings that must not be used, one row each with stage, source and reason."""
    return rejected_recordings(validate_recordings(recordings, samples))


def rejected_recordings(checks: DataFrame) -> DataFrame:
    """The bad recordings among those checked by :func:`validate_recordings`."""
    return checks.where(~F.col("ok")).select(F.lit("recording").alias("stage"), F.col("recording_id").cast("string").alias("source"),
                                             F.col("reason"))


def run_summary(failures: DataFrame, inputs: DataFrame) -> DataFrame:
    """Per stage: inputs, failures and the failed inputs sorted as text.

    ``inputs`` has one row per (stage, source) considered; ``failures`` one
    row per (stage, source) that failed.  A null source stands for a stage without inputs.  The failure list is file-level
    metadata, not samples.
    """
    n_in = inputs.groupBy("stage").agg(F.countDistinct("source").alias("n_inputs"))
    failed = failures.groupBy("stage").agg(
        F.countDistinct("source").alias("n_failed"),
        F.sort_array(F.collect_set("source")).alias("failed"))
    j = n_in.join(failed, "stage", "left")
    return j.select("stage", "n_inputs",
                    F.coalesce("n_failed", F.lit(0).cast("long")).alias("n_failed"),
                    F.coalesce("failed", F.array().cast("array<string>")).alias("failed"))


def time_gaps(samples: DataFrame, max_gap_seconds: float = 1.0) -> DataFrame:
    """Per unit-day, each step between consecutive samples longer than ``max_gap_seconds``.

    Samples are taken in (Time, recording, seq) order, so overlapping
    recordings fill each other's gaps.  The previous time within a minute
    block comes from a window; the first sample of a block is compared with
    the last time of the previous block, from a one-row-per-block summary.
    """
    part = [*KEY, BLOCK]
    rows = with_time_block(day_samples(samples).select(*KEY, *ORDER)).where(
        F.col("unit").isNotNull() & F.col(BLOCK).isNotNull())
    w = Window.partitionBy(*part).orderBy(*ORDER)
    rows = rows.withColumn("_prev", F.lag("Time").over(w))
    blocks = rows.groupBy(*part).agg(F.max("Time").alias("_last"))
    wd = Window.partitionBy(*KEY).orderBy(BLOCK)
    edges = blocks.select(*part, F.lag("_last").over(wd).alias("_prev_block"))
    j = rows.join(edges, part)
    prev = F.coalesce("_prev", "_prev_block")
    step = F.timestamp_diff("MICROSECOND", prev, F.col("Time")) / F.lit(1_000_000.0)
    return (j.withColumn("seconds", step).where(F.col("seconds") > F.lit(max_gap_seconds))
            .select(*KEY, prev.alias("gap_start"), F.col("Time").alias("gap_end"), "seconds"))
