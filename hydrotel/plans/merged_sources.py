"""Decoded recordings and legacy CSV exports as one series per day, and its daily results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotel.functions.clock import reaches_cutoff
from hydrotel.operators.fatigue import rainflow_cycles, threshold_cycle_counts
from hydrotel.operators.operations import daily_start_stop
from hydrotel.operators.quality import quarantine_recordings, usable_recordings
from hydrotel.operators.samples import KEY, day_samples
from hydrotel.schema import CHANNELS
from hydrotel.sinks.files import save_table
from hydrotel.sources.csv_exports import csv_samples, rejected_csv_files


def merge_sources(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Day samples of recordings and CSV exports, in a form that every day operator takes.

    Day operators order rows by ``Time``, ``recording_id`` and ``seq``.  Here
    ``recording_id`` holds the export's ``file_name`` and the recording's ``id``, one of
    them null.  Nulls come first, so at one time recordings stand before exports,
    and exports follow by name and line.  Rows of moments that both sources cover
    all stay.
    """
    def origin(file_name: str, number: str) -> F.Column:
        return F.struct(F.expr(f"cast({file_name} as string)").alias("file_name"), F.expr(f"cast({number} as long)").alias("id")).alias("recording_id")

    recorded = day_samples(samples).select(*KEY, "Time", origin("null", "recording_id"), "seq", *CHANNELS)
    exported = csv_samples(lines).select(*KEY, "Time", origin("file_name", "null"), F.col("line_no").alias("seq"), *CHANNELS)
    return recorded.unionByName(exported)


def daily_results_of(days: DataFrame) -> DataFrame:
    """Per unit-day of a merged series: rows by source, completeness, starts, stops, states and cycles at each range."""
    sources = days.groupBy(*KEY).agg(F.count("recording_id.id").alias("n_recorded"), F.count("recording_id.file_name").alias("n_csv"))
    operation = daily_start_stop(days).select(*KEY, reaches_cutoff("last_time").alias("is_complete"),
                                              "starts", "stops", "first_state", "last_state")
    cycles = threshold_cycle_counts(sources.select(*KEY), rainflow_cycles(days)).select(*KEY, "n_14", "n_10_5", "n_7")
    return sources.join(operation, list(KEY)).join(cycles, list(KEY))


def merged_sources_job(recordings: DataFrame, samples: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Stores the merged days and the rejected inputs below ``root``; returns the daily results.

    Days are stored by unit and day.  Running the job again replaces the days it
    finds, so nothing is stored twice.
    """
    rejects = quarantine_recordings(recordings, samples).unionByName(rejected_csv_files(lines))
    save_table(rejects, f"{root}/rejects")
    usable = samples.join(usable_recordings(recordings).select("recording_id"), "recording_id", "left_semi")
    return daily_results_of(save_table(merge_sources(usable, lines), f"{root}/days", KEY))
