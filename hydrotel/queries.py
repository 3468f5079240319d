"""Table-level entry points: each reads the telemetry tables of a folder and
returns one result DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per table (``sensor_samples.parquet`` and so on).  Parameters that a
caller may want to vary are keyword arguments with the model's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotel.operators import channel_health as health
from hydrotel.operators import fatigue as fat
from hydrotel.operators import lineage
from hydrotel.operators import load_spectrum as load
from hydrotel.operators import quality
from hydrotel.operators import running
from hydrotel.operators import signals as sg
from hydrotel.operators import trends
from hydrotel.sources import csv_exports as csvx
from hydrotel.functions import clock as clk
from hydrotel.operators.samples import KEY, day_samples
from hydrotel.plans import carry_over as co
from hydrotel.plans import merged_sources as ms
from hydrotel.plans import raw_archives as raw
from hydrotel.schema import MATRIX_SUFFIX
from hydrotel.session import ensure_checkpoint_dir, new_run_dir
from hydrotel.sinks import csv_files as csvf
from hydrotel.sinks.files import save_manifest, save_table
from hydrotel.streaming import jobs as sj
from hydrotel.streaming.versioned import file_stream
from hydrotel.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_samples")


# -- start/stop operations ---------------------------------------------------


# -- data quality ------------------------------------------------------------

def _recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings")


def validate_recordings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per recording: whether its samples may be used, and why not.  The bad ones go to the table ``root``/rejects."""
    root = root or new_run_dir(spark, "recording_checks")
    checks = save_table(quality.validate_recordings(_recordings(spark, folder), _samples(spark, folder)), f"{root}/checks")
    save_table(quality.rejected_recordings(checks), f"{root}/rejects")
    return checks


def parse_time_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: the time channel as written, accepted or not, times parsed and not."""
    return quality.parse_time_channels(_recordings(spark, folder), _samples(spark, folder))


def conform_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: columns in canonical order with extras after, and the missing channels."""
    return quality.conform_channels(_recordings(spark, folder))


def valid_time_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings with a time channel and at least one parseable time."""
    return quality.valid_time_sources(_recordings(spark, folder), _samples(spark, folder))


def day_completeness(spark: SparkSession, folder: str, cutoff: str = "23:59:59") -> DataFrame:
    """Per unit-day: count, first and last time, and completeness at the cutoff."""
    return quality.day_completeness(_samples(spark, folder), cutoff)


def exportable_days(spark: SparkSession, folder: str, include_incomplete: bool = False) -> DataFrame:
    """Unit-days that may be exported."""
    return quality.exportable_days(_samples(spark, folder), include_incomplete)


def missing_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical channels without any value in a unit-day."""
    return quality.missing_channels(_samples(spark, folder))


def consolidate_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores all samples by unit and day in ``root``/days; returns rows and time span per unit, day and recording."""
    days = save_table(day_samples(_samples(spark, folder)), f"{root or new_run_dir(spark, 'consolidated')}/days", KEY)
    return quality.consolidate_days(days)


# -- per-sample signals and names ----------------------------------------------

def shift_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder and plant time of every distinct sample."""
    return sg.shift_clock(_samples(spark, folder))


def assign_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plant time and day of every distinct timed sample."""
    return sg.assign_day(_samples(spark, folder))


def epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Shifted epoch seconds of every distinct timed sample."""
    return sg.epoch_seconds_of(_samples(spark, folder))


def hydraulic_force(spark: SparkSession, folder: str) -> DataFrame:
    """Blade servo force of every distinct sample."""
    return sg.hydraulic_force(_samples(spark, folder))


def pressure_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Blade servo pressure difference and its limit flag for every distinct sample."""
    return sg.pressure_delta(_samples(spark, folder))


def blade_angle(spark: SparkSession, folder: str) -> DataFrame:
    """Blade angle in degrees of every distinct sample."""
    return sg.blade_angle(_samples(spark, folder))


def k_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Force and K factor of every distinct sample."""
    return sg.k_factor(_samples(spark, folder))


def channel_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Channels packed into one array, and one read back by position."""
    return sg.channel_matrix_of(_samples(spark, folder))


def day_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix and report file names of every unit-day."""
    return sg.day_file_names(_samples(spark, folder))


def day_from_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Date and unit read back from the ledger's and the report list's file names."""
    ledger = read_table(spark, folder, "ledger_entries").select(F.col("archivo").alias("name"))
    reports = read_table(spark, folder, "report_files").select(F.col("report_name").alias("name"))
    return sg.parse_day_file_names(ledger.unionByName(reports))


def pressure_limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit-day counts of pressure differences outside the limits."""
    return sg.pressure_limit_exceedances(_samples(spark, folder))


def elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Row number and elapsed seconds of every sample in its day."""
    return sg.elapsed_time(_samples(spark, folder))


def sort_within_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores each unit-day sorted in ``root``/days; returns the position of every sample in its day."""
    path = f"{root or new_run_dir(spark, 'sorted_days')}/days"
    return save_table(sg.sorted_days(_samples(spark, folder)), path, KEY, keep_order=True).select(
        *KEY, "pos", "recording_id", "seq", "Time")


def operating_series(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sample series behind the operating plots."""
    return sg.operating_series(_samples(spark, folder))


# -- fatigue -------------------------------------------------------------------

def rainflow_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Rainflow cycles of each unit-day's hydraulic force."""
    return fat.rainflow_cycles(_samples(spark, folder))


def turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Reversal points of each unit-day's hydraulic force."""
    return fat.turning_points_of(_samples(spark, folder))


def delta_k_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles reaching each deltaK threshold (14, 10.5 and 7 kN)."""
    return fat.delta_k_filter(fat.rainflow_cycles(_samples(spark, folder)))


def fill_empty_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying cycles per unit-day and threshold, with placeholder rows where none qualify."""
    samples = _samples(spark, folder)
    return fat.threshold_counts(fat.days_with_samples(samples), fat.rainflow_cycles(samples))


def threshold_cycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit-day cycle totals and counts at each threshold range."""
    samples = _samples(spark, folder)
    return fat.threshold_cycle_counts(fat.days_with_samples(samples), fat.rainflow_cycles(samples))


def cycle_peak_k_factor(spark: SparkSession, folder: str) -> DataFrame:
    """K factor at each cycle's peak force."""
    return fat.cycle_peak_k_factor(fat.rainflow_cycles(_samples(spark, folder)))


def unit_load_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles over each unit's whole history, by range and mean class."""
    return load.unit_load_spectrum(_usable_samples(spark, folder))


def fatigue_by_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles of each unit during starts and stops, in steady running and at standstill."""
    return fat.fatigue_by_operation(_usable_samples(spark, folder))


# -- archive listing -------------------------------------------------------------

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_archives")


# -- legacy CSV exports -----------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_export_lines")


def csv_exports_to_day_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows of the legacy CSV exports, channels matched by header name."""
    return csvx.csv_samples(_lines(spark, folder))


def csv_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV export: time column, missing and extra channels, line counts."""
    return csvx.csv_file_profiles(_lines(spark, folder))


def union_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded recordings and CSV exports stacked into one sample table."""
    return csvx.union_recordings(_samples(spark, folder), _lines(spark, folder))


# -- ledger ----------------------------------------------------------------------


def archive_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What every uploaded archive led to, and which ledger days and reports are missing or out of date."""
    return lineage.archive_outcomes(_archives(spark, folder), _recordings(spark, folder), _samples(spark, folder),
                                    read_table(spark, folder, "report_files"), read_table(spark, folder, "ledger_entries"))


# -- quarantine and run summary ------------------------------------------------------

def quarantine_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Bad recordings and bad CSV exports, each once with stage and reason."""
    recs = quality.quarantine_recordings(_recordings(spark, folder), _samples(spark, folder))
    return recs.unionByName(csvx.rejected_csv_files(_lines(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage: inputs, failures and the failed inputs."""
    recordings = _recordings(spark, folder)
    lines = _lines(spark, folder)
    stages = spark.range(1).select(F.explode(F.array(F.lit("recording"), F.lit("csv"))).alias("stage"), F.lit(None).cast("string").alias("source"))
    inputs = (stages.unionByName(recordings.select(F.lit("recording").alias("stage"), F.col("recording_id").cast("string").alias("source")))
              .unionByName(lines.select(F.lit("csv").alias("stage"), F.col("file_name").alias("source"))))
    return quality.run_summary(quarantine_inputs(spark, folder), inputs)


# -- exports ---------------------------------------------------------------------------

def _usable_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of recordings whose own metadata allows them: equal channel lengths and a time channel."""
    ok = quality.usable_recordings(_recordings(spark, folder)).select("recording_id")
    return _samples(spark, folder).join(ok, "recording_id", "left_semi")


def daily_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one semicolon CSV per unit-day (comma decimals) and returns its lines."""
    root = new_run_dir(spark, "daily_csv")
    lines = save_table(csvf.daily_csv_lines(_samples(spark, folder)), f"{root}/lines")
    save_manifest(csvf.export_daily_csv(lines, f"{root}/files"), f"{root}/manifest")
    return lines


def recording_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one semicolon CSV per usable recording (point decimals) and returns the file manifest."""
    root = new_run_dir(spark, "recording_csv")
    lines = csvf.recording_csv_lines(_recordings(spark, folder), _samples(spark, folder))
    return save_manifest(csvf.export_recording_csv(lines, f"{root}/files"), f"{root}/manifest")


# -- jobs ------------------------------------------------------------------------------


def raw_archives_to_day_samples(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Opens raw archives, decodes their recordings and stores the samples by unit and day; returns these."""
    return raw.raw_archives_job(read_table(spark, folder, "raw_archives"), root or new_run_dir(spark, "raw_archives"))


def merged_sources_daily_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merges recordings and legacy CSV exports into their days, stores them and returns each day's results."""
    return ms.merged_sources_job(_recordings(spark, folder), _samples(spark, folder), _lines(spark, folder),
                                 root or new_run_dir(spark, "merged_sources"))


# -- streams -----------------------------------------------------------------------------

# Each stream keeps its position and its tables in ``root``; called again with the same folder it takes new files only.

# Files that one micro-batch of a registered stream takes at most.
FILES_PER_BATCH = 256


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as a stream, whether it is one Parquet file or a folder of part files."""
    ensure_checkpoint_dir(spark)
    path = f"{folder}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return file_stream(spark, folder, f"{name}.parquet", FILES_PER_BATCH)
    return file_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)


def day_status_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streams the samples in and returns the current per unit-day status."""
    return sj.day_status_stream(_stream(spark, folder, "sensor_samples"), root or new_run_dir(spark, "day_status"))


def daily_results_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streams the samples in and returns the current daily start/stop results."""
    return sj.daily_results_stream(_stream(spark, folder, "sensor_samples"), root or new_run_dir(spark, "daily_results"))


def fatigue_results_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streams the samples in and returns the current per unit-day threshold cycle counts."""
    return sj.fatigue_results_stream(_stream(spark, folder, "sensor_samples"), root or new_run_dir(spark, "fatigue_results"))


def archive_stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streams the archive listing in, ingesting each new archive once; returns the day table."""
    return sj.archive_stream_ingest(_stream(spark, folder, "upload_archives"), _recordings(spark, folder),
                                    _samples(spark, folder), root or new_run_dir(spark, "archive_stream"))


# -- fleet reporting -------------------------------------------------------------------


def monthly_fatigue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and month: days, rainflow cycles and cycles at each range threshold."""
    samples = _samples(spark, folder)
    return fat.monthly_fatigue_summary(fat.days_with_samples(samples), fat.rainflow_cycles(samples))


def running_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a unit ran without a break, with its energy and peak power."""
    return running.running_periods(_usable_samples(spark, folder))


def channel_health(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and longest flat stretch of every channel and unit-day."""
    return health.channel_health(_samples(spark, folder))


def signal_rollups(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every channel condensed to minutes, hours and days; each level is stored in ``root`` too."""
    return trends.signal_rollups(_usable_samples(spark, folder), root or new_run_dir(spark, "rollups"))


def pressure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's blade pressure difference beside that of earlier days at the same operating points."""
    return trends.pressure_drift(_usable_samples(spark, folder))


# -- input reports ----------------------------------------------------------------------


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy CSV exports that give no samples, with the reason."""
    return csvx.rejected_csv_files(_lines(spark, folder))


def csv_missing_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical channels absent from each legacy CSV export's header."""
    return csvx.missing_csv_channels(_lines(spark, folder))


def time_gaps(spark: SparkSession, folder: str, max_gap_seconds: float = 1.0) -> DataFrame:
    """Per unit-day, each step longer than ``max_gap_seconds`` between consecutive samples."""
    return quality.time_gaps(_samples(spark, folder), max_gap_seconds)
