"""Open days across runs: rows of unfinished days are kept and merged with later rows.

Each run appends its timed rows to a day store (partitioned by unit, day
and run, so a rerun of the same run replaces its own rows) and merges its
per-day aggregates into a status table: sample count and latest time.  A
day is released once its latest sample reaches the cutoff; since the
latest time only grows, a complete day never reopens.  Late rows for a
stored day are added to it, never replacing what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hydrotel.functions.clock import reaches_cutoff
from hydrotel.operators.samples import KEY, day_samples
from hydrotel.schema import DAY_CUTOFF
from hydrotel.sinks.files import save_table

OPEN = "open"
COMPLETE = "complete"

STATUS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("last_time", T.TimestampNTZType()),
    T.StructField("is_complete", T.BooleanType()),
    T.StructField("run", T.LongType()),
])


def read_status(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STATUS).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], STATUS)


def merge_status(old: DataFrame, batch: DataFrame, run: int, cutoff: str = DAY_CUTOFF) -> DataFrame:
    """Status after adding ``batch`` (unit, day, n_samples, last_time) to ``old``.

    Counts add up and the latest time is the greater one; only changed days
    are returned, tagged with ``run``.
    """
    b = batch.select(*KEY, F.col("n_samples").alias("_n"), F.col("last_time").alias("_t"))
    j = b.join(old.select(*KEY, "n_samples", "last_time"), list(KEY), "left")
    n = (F.coalesce("n_samples", F.lit(0)) + F.col("_n")).cast("long")
    t = F.greatest("last_time", "_t")
    return j.select(*KEY, n.alias("n_samples"), t.alias("last_time"),
                    reaches_cutoff(t, cutoff).alias("is_complete"), F.lit(run).cast("long").alias("run"))


def store_runs(samples: DataFrame, root: str) -> DataFrame:
    """Store timed rows by the ``run`` that brings them, in one pass for any number of runs."""
    return save_table(day_samples(samples), f"{root}/days", (*KEY, "run"))


def fold_run(stored: DataFrame, root: str, run: int, cutoff: str = DAY_CUTOFF) -> DataFrame:
    """Fold a stored run into the day status; returns the days that it changed.

    Runs are numbered in the order they are folded.  Status rows are
    versioned by run number: the current status of a day is its row from the
    latest run that touched it, and folding a run again replaces its own rows.
    """
    spark = stored.sparkSession
    mine = stored.where(F.col("run") == run)
    batch = mine.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"), F.max("Time").alias("last_time"))
    current = current_status(read_status(spark, f"{root}/status").where(F.col("run") != run))
    changed = merge_status(current, batch, run, cutoff)
    return save_table(changed, f"{root}/status", ("run",))


def current_status(status: DataFrame) -> DataFrame:
    """The latest row of each day."""
    return status.groupBy(*KEY).agg(*[F.max_by(c, "run").alias(c) for c in ("n_samples", "last_time", "is_complete", "run")])


def state_text(complete) -> F.Column:
    return F.when(complete.isNull(), F.lit(None).cast("string")).when(complete, F.lit(COMPLETE)).otherwise(F.lit(OPEN))
