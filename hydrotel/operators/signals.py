"""Per-sample signals and names derived from the day samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions import signals as sig
from hydrotel.functions.channels import channel_at, channel_matrix
from hydrotel.functions.clock import day_from_file_name, epoch_seconds, matrix_file_name, report_file_name, unit_from_file_name
from hydrotel.operators.ordering import BLOCK, positions, with_time_block
from hydrotel.operators.samples import KEY, ORDER, day_samples, distinct_samples, with_plant_time
from hydrotel.schema import CHANNELS, DP_LOWER, DP_UPPER, FS_HZ


def shift_clock(samples: DataFrame) -> DataFrame:
    """Recorder time and plant time of every distinct sample."""
    return with_plant_time(distinct_samples(samples)).select("recording_id", "seq", "recorded_at", "Time")


def assign_day(samples: DataFrame) -> DataFrame:
    """Plant time and calendar day of every distinct timed sample."""
    d = with_plant_time(distinct_samples(samples)).where(F.col("Time").isNotNull())
    return d.select("recording_id", "seq", "unit", "Time", "day")


def epoch_seconds_of(samples: DataFrame) -> DataFrame:
    """Shifted time as fractional seconds since 1970, the clock of day matrices."""
    d = with_plant_time(distinct_samples(samples)).where(F.col("Time").isNotNull())
    return d.select("recording_id", "seq", "Time", epoch_seconds("Time").alias("time_epoch"))


def hydraulic_force(samples: DataFrame) -> DataFrame:
    return distinct_samples(samples).select("recording_id", "seq", sig.hydraulic_force().alias("force"))


def pressure_delta(samples: DataFrame) -> DataFrame:
    dp = sig.pressure_delta()
    return distinct_samples(samples).select("recording_id", "seq", dp.alias("dP"), sig.outside_limits(dp).alias("outside"))


def blade_angle(samples: DataFrame) -> DataFrame:
    return distinct_samples(samples).select("recording_id", "seq", sig.blade_angle().alias("angle"))


def k_factor(samples: DataFrame) -> DataFrame:
    force = sig.hydraulic_force()
    return distinct_samples(samples).select("recording_id", "seq", force.alias("force"), sig.k_factor(force).alias("K"))


def channel_matrix_of(samples: DataFrame) -> DataFrame:
    """The 16 channels packed in canonical order, and Frecuencia read back at position 13."""
    # Packed first: one array in a row is looked up and moved at less cost than 16 columns.
    d = distinct_samples(samples.select("recording_id", "seq", channel_matrix().alias("data")))
    return d.withColumn("at13", channel_at("data", 13))


def day_file_names(samples: DataFrame) -> DataFrame:
    """Matrix and report file names of every unit-day with samples."""
    days = day_samples(samples).select(*KEY).distinct()
    return days.select(*KEY, matrix_file_name("day", "unit").alias("mat_name"),
                       report_file_name("day", "unit").alias("report_name"))


def parse_day_file_names(names: DataFrame, column: str = "name") -> DataFrame:
    """Date, unit and validity read back from day-file names."""
    n = names.select(F.col(column).alias("name")).distinct()
    day = day_from_file_name("name")
    return n.select("name", day.alias("day"), unit_from_file_name("name").alias("unit"), day.isNotNull().alias("ok"))


def pressure_limit_exceedances(samples: DataFrame, upper: float = DP_UPPER, lower: float = DP_LOWER) -> DataFrame:
    """Per unit-day: samples with a valid pressure difference, how many lie outside the limits, and its range."""
    dp = sig.finite_or_null(sig.pressure_delta())
    d = day_samples(samples).withColumn("_dp", dp)
    return d.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count("_dp").alias("n_valid"),
        F.count_if(F.col("_dp") > F.lit(upper)).alias("n_above"),
        F.count_if(F.col("_dp") < F.lit(lower)).alias("n_below"),
        F.max("_dp").alias("max_dP"),
        F.min("_dp").alias("min_dP"),
    )


def minute_sizes(samples: DataFrame) -> DataFrame:
    """Per unit-day and minute: its last ``Time`` and its number of samples ``_n``."""
    return with_time_block(day_samples(samples)).groupBy(*KEY, BLOCK).agg(
        F.max("Time").alias("Time"), F.count(F.lit(1)).alias("_n"))


def numbered_samples(samples: DataFrame, columns: list[str] | tuple[str, ...] = (),
                     minutes: DataFrame | None = None) -> DataFrame:
    """Day samples with ``pos``, their 1-based position in (Time, recording, seq) order.

    ``minutes`` is the result of :func:`minute_sizes` for these days, if it is stored already.
    """
    d = day_samples(samples).select(*KEY, *ORDER, *[c for c in columns if c not in (*KEY, *ORDER)])
    if columns and minutes is None:
        # Counting takes a scan of two columns, numbering these rows twice another shuffle of them.
        minutes = minute_sizes(samples)
    return positions(with_time_block(d), KEY, ORDER, "pos", sizes=minutes).drop(BLOCK)


def elapsed_time(samples: DataFrame, fs: float = FS_HZ) -> DataFrame:
    """Row number within the day and elapsed seconds from it; real time gaps are ignored."""
    n = numbered_samples(samples)
    return n.select(*KEY, "recording_id", "seq", F.col("pos").alias("row_no"),
                    ((F.col("pos") - 1) / F.lit(fs)).alias("t"))


def sorted_days(samples: DataFrame) -> DataFrame:
    """All rows in day order, each unit-day in one task, with their positions: ready to be stored by unit and day."""
    day = Window.partitionBy(*KEY).orderBy(*ORDER)
    return day_samples(samples).select(*KEY, F.row_number().over(day).cast("long").alias("pos"), *ORDER, *CHANNELS)


def operating_series(samples: DataFrame, fs: float = FS_HZ) -> DataFrame:
    """Per sample: elapsed seconds, power, blade angle, pressure difference and its limits."""
    n = numbered_samples(samples, ["Potencia", "Alabes", "Pres_Abr_Alab", "Pres_Cerr_Alab"])
    dp = sig.pressure_delta()
    return n.select(
        *KEY,
        ((F.col("pos") - 1) / F.lit(fs)).alias("t"),
        "Potencia",
        sig.blade_angle().alias("blade_angle"),
        dp.alias("dP"),
        sig.outside_limits(dp).alias("outside"),
        F.lit(DP_UPPER).alias("upper"),
        F.lit(DP_LOWER).alias("lower"),
    )
