"""Fatigue: hydraulic force, turning points, rainflow cycles and deltaK tables.

Each unit-day's force series is counted on its own, in sample order; nothing
carries over from one day to the next.  Samples are numbered from 0 in
(Time, recording, seq) order before null and NaN forces are skipped, so
cycle times come from sample positions, not clock times.

Numbering and turning points are JVM windows over each unit-day; only the
stack count itself, which is sequential, runs in an Arrow-batched Python
function, over the day's reversal points as (index, force).  A hot unit
spreads over its days; a day is bounded by the sampling rate - at 10 Hz
one recording stream is 864,000 samples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions import signals as sig
from hydrotel.operators.ordering import is_start, is_stop
from hydrotel.operators.rainflow import count_cycles
from hydrotel.operators.samples import KEY, ORDER, day_samples
from hydrotel.schema import CYCLES, DELTA_K_THRESHOLDS, FS_HZ

def force_series(samples: DataFrame, *carried: str) -> DataFrame:
    """Day samples reduced to what the count needs: key, order and force, and columns to carry along."""
    return day_samples(samples).select(*KEY, *ORDER, sig.hydraulic_force().alias("force"), *carried)


def turning_point_rows(samples: DataFrame, *carried: str) -> DataFrame:
    """Reversal points of each unit-day's force: (unit, day, idx, force), and the columns ``carried``.

    Samples are numbered from 0 in (Time, recording, seq) order; null and
    NaN forces are then skipped.  Runs of equal values collapse to their
    first sample; of what remains, the first point, the last point and every
    point where the slope changes sign are kept.

    The windows are partitioned by (unit, day): the stack count that follows
    is sequential per day, so the day's rows share one task either way, and
    the grouped count then needs no second exchange.  Window buffers spill
    to disk, so a long day costs time, not memory.
    """
    w = Window.partitionBy(*KEY).orderBy(*ORDER)
    f = F.col("_f")
    rows = (force_series(samples, *carried)
            .withColumn("_f", sig.finite_or_null("force"))
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_pf", F.last("_f", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    collapsed = (rows.where(f.isNotNull() & (F.col("_pf").isNull() | (f != F.col("_pf"))))
                 .withColumn("_nx", F.lead("_f").over(w)))
    prev, nxt = F.col("_pf"), F.col("_nx")
    keep = prev.isNull() | nxt.isNull() | (F.signum(f - prev) * F.signum(nxt - f) < 0)
    return collapsed.where(keep).select(*KEY, (F.col("_rn") - 1).cast("long").alias("idx"), f.alias("force"), *carried)


def _cycles_of_day(fs: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx", kind="mergesort")
        ti = pdf["idx"].to_numpy(dtype=np.int64)
        tv = pdf["force"].to_numpy(dtype=float)
        c, a, b = count_cycles(ti, tv)
        va, vb = tv[a], tv[b]
        return pd.DataFrame({
            "unit": pdf["unit"].iloc[0], "day": pdf["day"].iloc[0],
            "cycle_no": np.arange(1, len(c) + 1, dtype=np.int64),
            "Ciclos": c, "Rango": np.abs(va - vb), "Media": (va + vb) / 2,
            "ti": ti[a] / fs, "ts": ti[b] / fs,
        }, columns=CYCLES.fieldNames())
    return run


def turning_points_of(samples: DataFrame, fs: float = FS_HZ) -> DataFrame:
    """Reversal points of each unit-day's hydraulic force, with sample index and seconds."""
    t = turning_point_rows(samples)
    return t.select(*KEY, "idx", (F.col("idx") / F.lit(fs)).alias("t"), "force")


def rainflow_cycles(samples: DataFrame, fs: float = FS_HZ) -> DataFrame:
    """Half and full cycles of each unit-day's hydraulic force, numbered in emission order.

    The stack count is sequential, so each day's reversal points - only
    those, as (index, force) - form one group for an Arrow-batched Python
    function; everything before it runs in the JVM, in the same partitions.
    """
    return turning_point_rows(samples).groupBy(*KEY).applyInPandas(_cycles_of_day(fs), CYCLES)


def delta_k(cycles: DataFrame) -> F.Column:
    """Force range of a cycle, computed from its extremes as the reports do."""
    return (F.col("Media") + F.col("Rango") / 2) - (F.col("Media") - F.col("Rango") / 2)


def _thresholds(thresholds) -> F.Column:
    return F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))


def delta_k_filter(cycles: DataFrame, thresholds=DELTA_K_THRESHOLDS) -> DataFrame:
    """For each threshold, the cycles whose deltaK reaches it.  The sets are nested, not bins."""
    c = cycles.withColumn("deltaK", delta_k(cycles)).withColumn("threshold", _thresholds(thresholds))
    return c.where(F.col("deltaK") >= F.col("threshold")).select(
        *KEY, "cycle_no", "threshold", "Ciclos", "Rango", "Media", "ti", "ts", "deltaK")


def days_with_samples(samples: DataFrame) -> DataFrame:
    return day_samples(samples).select(*KEY).distinct()


def threshold_counts(days: DataFrame, cycles: DataFrame, thresholds=DELTA_K_THRESHOLDS,
                     measure: str = "deltaK") -> DataFrame:
    """Per unit-day and threshold: qualifying cycles, and whether the table is a placeholder.

    ``measure`` is ``deltaK`` (range recomputed from the extremes) or
    ``Rango``.  A threshold no cycle reaches is reported as one all-zero
    placeholder row.
    """
    value = delta_k(cycles) if measure == "deltaK" else F.col(measure)
    hits = (cycles.withColumn("_m", value).withColumn("threshold", _thresholds(thresholds))
            .where(F.col("_m") >= F.col("threshold"))
            .groupBy(*KEY, "threshold").agg(F.count(F.lit(1)).alias("n_cycles")))
    grid = days.withColumn("threshold", _thresholds(thresholds))
    j = grid.join(hits, [*KEY, "threshold"], "left")
    n = F.coalesce(F.col("n_cycles"), F.lit(0)).cast("long")
    return j.select(*KEY, "threshold", n.alias("n_cycles"),
                    F.when(n == 0, F.lit(1).cast("long")).otherwise(n).alias("n_rows"),
                    (n == 0).alias("is_placeholder"))


def threshold_tables(days: DataFrame, cycles: DataFrame, thresholds=DELTA_K_THRESHOLDS) -> DataFrame:
    """The three deltaK tables of each unit-day, with a zero row where a table would be empty."""
    rows = (delta_k_filter(cycles, thresholds)
            .select(*KEY, "threshold", "cycle_no", "Ciclos", "Rango", "Media", "ti", "ts", "deltaK")
            .withColumn("is_placeholder", F.lit(False)))
    grid = days.withColumn("threshold", _thresholds(thresholds))
    empty = grid.join(rows.select(*KEY, "threshold").distinct(), [*KEY, "threshold"], "left_anti")
    zero = F.lit(0.0)
    placeholders = empty.select(*KEY, "threshold", F.lit(None).cast("long").alias("cycle_no"),
                                *[zero.alias(c) for c in ("Ciclos", "Rango", "Media", "ti", "ts", "deltaK")],
                                F.lit(True).alias("is_placeholder"))
    return rows.unionByName(placeholders)


def threshold_cycle_counts(days: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per unit-day: cycle rows, summed counts, largest range and rows at each threshold range."""
    agg = cycles.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("Ciclos").alias("sum_cycles"),
        F.max("Rango").alias("max_range"),
        F.count_if(F.col("Rango") >= 14.0).alias("n_14"),
        F.count_if(F.col("Rango") >= 10.5).alias("n_10_5"),
        F.count_if(F.col("Rango") >= 7.0).alias("n_7"),
    )
    j = days.join(agg, list(KEY), "left")
    zero = F.lit(0).cast("long")
    return j.select(*KEY,
                    F.coalesce("n_rows", zero).alias("n_rows"),
                    F.coalesce("sum_cycles", F.lit(0.0)).alias("sum_cycles"),
                    "max_range",
                    F.coalesce("n_14", zero).alias("n_14"),
                    F.coalesce("n_10_5", zero).alias("n_10_5"),
                    F.coalesce("n_7", zero).alias("n_7"))


def cycle_peak_k_factor(cycles: DataFrame) -> DataFrame:
    """Each cycle's peak force (mean plus half range) and the K factor there."""
    peak = F.col("Media") + F.col("Rango") / 2
    return cycles.select(*KEY, "cycle_no", "Rango", peak.alias("peak"), sig.k_factor(peak).alias("K"))


def monthly_fatigue_summary(days: DataFrame, cycles: DataFrame, thresholds=DELTA_K_THRESHOLDS) -> DataFrame:
    """Per (unit, month): days counted, summed cycle counts, largest range and cycles at each threshold.

    ``days`` are the unit-days with samples; a day without cycles still
    counts as a day.  Threshold columns count cycle rows whose range
    reaches 14, 10.5 and 7 kN, as the daily summary does.
    """
    daily = threshold_cycle_counts(days, cycles).withColumn("month", F.trunc("day", "month"))
    return daily.groupBy("unit", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("sum_cycles").alias("sum_cycles"),
        F.max("max_range").alias("max_range"),
        F.sum("n_14").cast("long").alias("n_14"),
        F.sum("n_10_5").cast("long").alias("n_10_5"),
        F.sum("n_7").cast("long").alias("n_7"),
    )


TRANSITION, RUNNING, STOPPED = "transition", "running", "stopped"
PHASE_CYCLES = "unit string, phase string, Ciclos double, Rango double"


def _phases_of_day(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("idx", kind="mergesort")
    force, moves = pdf["force"].to_numpy(dtype=float), pdf["moves"].to_numpy()
    c, a, b = count_cycles(pdf["idx"].to_numpy(), force)
    steady = np.where(pdf["is_on"].to_numpy(dtype=bool)[a], RUNNING, STOPPED)
    return pd.DataFrame({"unit": pdf["unit"].iloc[0], "phase": np.where(moves[b] > moves[a], TRANSITION, steady),
                         "Ciclos": c, "Rango": np.abs(force[a] - force[b])})


def fatigue_by_operation(samples: DataFrame, thresholds=DELTA_K_THRESHOLDS) -> DataFrame:
    """Per unit and phase: cycle rows, and summed cycles whose range reaches each threshold.

    A cycle belongs to a transition if the unit starts or stops between its two ends,
    up to the later one.  Otherwise it is running or stopped, as it was at the earlier
    end.  Every reversal point carries how often the unit had started or stopped that
    day so far, so the numbers at a cycle's ends tell whether anything lies between.
    """
    day = Window.partitionBy(*KEY).orderBy(*ORDER)
    before, now = F.lag("_signal").over(day), F.col("_signal")
    moved = F.coalesce(is_start(before, now) | is_stop(before, now), F.lit(False))
    rows = (day_samples(samples).withColumn("_signal", sig.finite_or_null("Frecuencia"))
            .withColumn("_moved", moved.cast("int"))
            .withColumn("moves", F.sum("_moved").over(day.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("is_on", F.coalesce(now > 0, F.lit(False))))
    cycles = turning_point_rows(rows, "moves", "is_on").groupBy(*KEY).applyInPandas(_phases_of_day, PHASE_CYCLES)
    reaching = [F.sum(F.when(F.col("Rango") >= t, F.col("Ciclos")).otherwise(0.0)).alias(f"cycles_{t:g}".replace(".", "_"))
                for t in thresholds]
    return cycles.groupBy("unit", "phase").agg(F.count(F.lit(1)).alias("n_rows"), *reaching)
