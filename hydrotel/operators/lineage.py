"""What became of every uploaded archive: samples, ledger days and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotel.functions.clock import matrix_file_name, report_file_name
from hydrotel.operators.quality import usable_recordings
from hydrotel.operators.samples import KEY, day_samples
from hydrotel.sources.archives import listed_archives


def recording_days(samples: DataFrame) -> DataFrame:
    """Per recording, unit and day: its different timed samples, however often each is stored.

    Positions are set as bits, which tasks combine before anything is shuffled, so
    that a recording moves as a few kilobytes and not as its rows.
    """
    bits = day_samples(samples).groupBy("recording_id", *KEY, F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("seq"))).alias("n"))
    return bits.groupBy("recording_id", *KEY).agg(F.sum("n").cast("long").alias("n_samples"))


def archive_outcomes(archives: DataFrame, recordings: DataFrame, samples: DataFrame,
                     reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per listed archive, also if nothing came of it.

    Counts its recordings, the rejected ones (unequal channel lengths, no time channel
    or no valid time), the different timed samples of the others and the days that
    these touch.  Three sorted lists name the day files that the ledger lacks, the
    reports not written yet, and those written before the archive was uploaded, which
    therefore miss its samples.
    """
    listed = listed_archives(archives).select("archive_id", "unit", "archive_name", "uploaded_at")
    days = recording_days(samples)
    usable = usable_recordings(recordings).select("recording_id", "archive_id")
    used = days.join(usable, "recording_id")
    counts = (recordings.groupBy("archive_id").agg(F.count(F.lit(1)).alias("n_recordings"))
              .join(used.groupBy("archive_id").agg(F.countDistinct("recording_id").alias("_used"),
                                                   F.sum("n_samples").alias("n_samples")), "archive_id", "left"))

    recorded = ledger.select(F.col("archivo").alias("_ledger")).distinct()
    written = reports.groupBy(F.col("report_name").alias("_report")).agg(F.min("written_at").alias("written_at"))
    touched = (used.select("archive_id", *KEY).distinct()
               .join(listed.select("archive_id", "uploaded_at"), "archive_id")
               .withColumn("_file", matrix_file_name("day", "unit")).withColumn("_name", report_file_name("day", "unit"))
               .join(recorded, F.col("_file") == F.col("_ledger"), "left")
               .join(written, F.col("_name") == F.col("_report"), "left"))
    names = lambda condition, name: F.array_sort(F.collect_set(F.when(condition, F.col(name))))
    found = touched.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        names(F.col("_ledger").isNull(), "_file").alias("missing_ledger"),
        names(F.col("_report").isNull(), "_name").alias("missing_reports"),
        names(F.col("written_at") < F.col("uploaded_at"), "_name").alias("stale_reports"))

    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    some = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return listed.join(counts, "archive_id", "left").join(found, "archive_id", "left").select(
        "archive_id", "unit", "archive_name", number("n_recordings").alias("n_recordings"),
        (number("n_recordings") - number("_used")).alias("n_rejected"), number("n_samples").alias("n_samples"),
        number("n_days").alias("n_days"), some("missing_ledger"), some("missing_reports"), some("stale_reports"))
