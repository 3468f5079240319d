"""The streaming jobs.  Each reads its source as a file stream and runs until caught up.

Every job keeps its position (and aggregation state) in a checkpoint under
its root folder and writes idempotently per micro-batch, so a stopped job
restarts where it left off and a replayed batch writes nothing twice.  None
of them uses a watermark: a unit that uploads late must still land in its
old days, and the state per unit-day is one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hydrotel.functions.clock import matrix_file_name, reaches_cutoff
from hydrotel.functions.signals import finite_or_null
from hydrotel.operators import fatigue as fat
from hydrotel.operators.operations import signal_blocks, start_stop_results
from hydrotel.operators.ordering import BLOCK, block_summaries, combine_blocks
from hydrotel.operators.samples import KEY, ORDER, day_samples, pruning_keys
from hydrotel.plans.ingest import DAY_SAMPLE_COLUMNS, ingest, read_day_samples
from hydrotel.schema import DAY_CUTOFF, DELTA_K_THRESHOLDS
from hydrotel.session import ensure_checkpoint_dir
from hydrotel.sinks.files import save_table
from hydrotel.sources.archives import listed_archives
from hydrotel.streaming.versioned import BATCH, latest, read_versions, run_until_caught_up, write_version

DAY_STATUS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("last_time", T.TimestampNTZType()),
    T.StructField("is_complete", T.BooleanType()),
])

DAILY_RESULTS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("starts", T.LongType()),
    T.StructField("stops", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("first_state", T.StringType()),
    T.StructField("last_state", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

THRESHOLD_COUNTS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("n_cycles", T.LongType()),
    T.StructField("is_placeholder", T.BooleanType()),
])


# -- day status ------------------------------------------------------------------

def day_status_stream(samples: DataFrame, root: str, cutoff: str = DAY_CUTOFF) -> DataFrame:
    """Keep per unit-day counts, last time and completeness current; returns the current table.

    A streaming aggregation holds one row per unit-day in the checkpointed
    state store; each micro-batch publishes the days it changed.
    """
    spark = samples.sparkSession
    agg = day_samples(samples).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"), F.max("Time").alias("last_time"))
    path = f"{root}/status"

    def publish(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*KEY, F.col("n_samples").cast("long").alias("n_samples"), "last_time",
                              reaches_cutoff("last_time", cutoff).alias("is_complete"))
        write_version(rows, path, batch_id, KEY)

    run_until_caught_up(agg, f"{root}/_checkpoint", publish, "update")
    return latest(read_versions(spark, path, DAY_STATUS), KEY)


# -- stored samples of touched days -------------------------------------------------

def _store_batch(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a micro-batch's timed rows to the sample store; returns the unit-days it touched.

    Rows sit under unit/day/batch, so a replayed batch overwrites its own
    partitions only and a day's rows are all the batches' rows for it.
    """
    rows = day_samples(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
    (rows.hint("rebalance", *KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*KEY, BATCH).parquet(path))
    return rows.select(*KEY).distinct()


def _stored_rows_of(spark: SparkSession, path: str, schema: T.StructType, touched: DataFrame) -> DataFrame:
    """Every stored row of the touched unit-days; the key filter prunes partitions."""
    full = T.StructType([*schema.fields, T.StructField("Time", T.TimestampNTZType()),
                         T.StructField("day", T.DateType()), T.StructField(BATCH, T.LongType())])
    stored = spark.read.schema(full).parquet(path)
    return stored.join(pruning_keys(touched), list(KEY), "left_semi")


SIGNAL_ROWS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("Time", T.TimestampNTZType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("signal", T.DoubleType()),
    T.StructField(BLOCK, T.IntegerType()),
    T.StructField(BATCH, T.LongType()),
])

BLOCK_COUNTS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField(BLOCK, T.IntegerType()),
    *[T.StructField(name, kind) for kind, names in (
        (T.LongType(), ("_starts_in", "_stops_in", "_present", "_n")), (T.DoubleType(), ("_first_v", "_last_v")),
        (T.TimestampNTZType(), ("_min_t", "_max_t"))) for name in names],
])


def store_signal(batch: DataFrame, batch_id: int, path: str, signal: str) -> DataFrame:
    """Add one signal of a micro-batch's rows to the stored ones; returns the minute blocks it touched.

    Files are sorted by block, so that reading a few blocks of a day skips the
    other pages of its files.  A replayed batch overwrites its own rows only.
    """
    rows = signal_blocks(batch, signal).withColumnRenamed(signal, "signal").withColumn(BATCH, F.lit(batch_id).cast("long"))
    (rows.select(*SIGNAL_ROWS.fieldNames()).hint("rebalance", *KEY).sortWithinPartitions(*KEY, BLOCK)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*KEY, BATCH).parquet(path))
    return rows.select(*KEY, BLOCK).distinct().checkpoint()


def rows_of_blocks(spark: SparkSession, path: str, touched: DataFrame) -> DataFrame:
    """The stored rows of the touched blocks.

    Other days' partitions are pruned, and so are pages outside the span of
    touched blocks.  For a few late rows that span is a few minutes.
    """
    low, high = touched.agg(F.min(BLOCK), F.max(BLOCK)).first()
    stored = spark.read.schema(SIGNAL_ROWS).parquet(path).where(F.col(BLOCK).between(low, high))
    days = pruning_keys(touched).distinct()
    return stored.join(days, list(KEY), "left_semi").join(touched, [*KEY, BLOCK], "left_semi")


def refresh_daily_results(batch: DataFrame, batch_id: int, root: str, signal: str = "Frecuencia") -> None:
    """One micro-batch of :func:`daily_results_stream`: recount the minute blocks that its rows touch.

    A day's result is put together from the stored summaries of its blocks, so a
    late row costs its own block's rows and one summary for each minute of its
    day.  Summaries always follow from all stored rows of a block: running a batch
    again leaves the tables as one run does.
    """
    spark = batch.sparkSession
    rows_path, blocks_path = f"{root}/signal", f"{root}/blocks"
    touched = store_signal(batch, batch_id, rows_path, signal)
    if touched.isEmpty():
        return
    rows = rows_of_blocks(spark, rows_path, touched).withColumn("_v", finite_or_null("signal"))
    fresh = block_summaries(rows, KEY, ORDER, "_v", present="signal")[1].select(*BLOCK_COUNTS.fieldNames())
    days = pruning_keys(touched).distinct()
    try:
        stored = spark.read.schema(BLOCK_COUNTS).parquet(blocks_path)
    except AnalysisException:
        stored = spark.createDataFrame([], BLOCK_COUNTS)
    kept = stored.join(days, list(KEY), "left_semi").join(touched, [*KEY, BLOCK], "left_anti")
    blocks = fresh.unionByName(kept).checkpoint()
    save_table(blocks, blocks_path, KEY)
    results = start_stop_results(combine_blocks(blocks, KEY))
    write_version(results.select(*KEY, "starts", "stops", "total", "first_state", "last_state",
                                 matrix_file_name("day", "unit").alias("file_name")), f"{root}/results", batch_id, KEY)


def daily_results(spark: SparkSession, root: str) -> DataFrame:
    """The current daily results kept under ``root``."""
    return latest(read_versions(spark, f"{root}/results", DAILY_RESULTS), KEY)


def daily_results_stream(samples: DataFrame, root: str, signal: str = "Frecuencia") -> DataFrame:
    """Daily start/stop results, kept current as rows reach a day in any order."""
    spark = samples.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_daily_results(batch, batch_id, root, signal)

    ensure_checkpoint_dir(spark)
    run_until_caught_up(samples, f"{root}/_checkpoint", refresh)
    return daily_results(spark, root)


def refresh_fatigue_results(batch: DataFrame, batch_id: int, root: str, schema: T.StructType,
                            thresholds=DELTA_K_THRESHOLDS) -> None:
    """One micro-batch of :func:`fatigue_results_stream`: store its rows, recount the days it touched.

    The touched days' cycles are counted again over all their stored rows.  They
    replace these days' rows in the table of cycles, which holds current ones only,
    and give a new version of the threshold counts.
    """
    spark = batch.sparkSession
    store, cycles_path, counts_path = f"{root}/samples", f"{root}/cycles", f"{root}/thresholds"
    touched = _store_batch(batch, store, batch_id).checkpoint()
    rows = _stored_rows_of(spark, store, schema, touched).drop(BATCH, "Time", "day")
    cycles = save_table(fat.rainflow_cycles(rows), cycles_path, KEY).join(pruning_keys(touched), list(KEY), "left_semi")
    counts = fat.threshold_counts(touched, cycles, thresholds, measure="Rango")
    write_version(counts.select(*THRESHOLD_COUNTS.fieldNames()), counts_path, batch_id, [*KEY, "threshold"])


def fatigue_results(spark: SparkSession, root: str) -> DataFrame:
    """The current per unit-day threshold counts kept under ``root``."""
    return latest(read_versions(spark, f"{root}/thresholds", THRESHOLD_COUNTS), [*KEY, "threshold"])


def fatigue_results_stream(samples: DataFrame, root: str, thresholds=DELTA_K_THRESHOLDS) -> DataFrame:
    """Per unit-day and threshold cycle counts, recounted for every day that receives rows."""
    spark = samples.sparkSession
    schema = samples.schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_fatigue_results(batch, batch_id, root, schema, thresholds)

    ensure_checkpoint_dir(spark)
    run_until_caught_up(samples, f"{root}/_checkpoint", refresh)
    return fatigue_results(spark, root)


# -- archive ingest ------------------------------------------------------------------

TAKEN = T.StructType([T.StructField("archive_id", T.LongType()), T.StructField("recording_id", T.LongType())])


def ingest_new_archives(batch: DataFrame, batch_id: int, recordings: DataFrame, samples: DataFrame,
                        root: str) -> None:
    """One micro-batch of :func:`archive_stream_ingest`: ingest listed archives with recordings not taken yet.

    Archives of earlier batches count too, if more of their recordings were decoded
    since.  Recordings taken by this same batch id do not count as taken, so a
    replayed batch writes the same run of the day table again.
    """
    spark = samples.sparkSession
    listing = listed_archives(batch)
    write_version(listing, f"{root}/listed", batch_id, ["archive_id"])
    listed = read_versions(spark, f"{root}/listed", listing.schema).drop(BATCH).dropDuplicates(["archive_id"])
    earlier = read_versions(spark, f"{root}/taken", TAKEN).where(F.col(BATCH) != batch_id)
    new = (recordings.join(listed, "archive_id", "left_semi").select(*TAKEN.fieldNames())
           .join(earlier, TAKEN.fieldNames(), "left_anti").checkpoint())
    ingest(recordings, listed, samples, f"{root}/days", new, run=batch_id)
    write_version(new, f"{root}/taken", batch_id, TAKEN.fieldNames())


def stream_day_table(spark: SparkSession, root: str) -> DataFrame:
    """The day table an archive stream has built under ``root``."""
    days = read_day_samples(spark, f"{root}/days")
    return days.select(*[c for c in DAY_SAMPLE_COLUMNS if c != "extra"])


def archive_stream_ingest(archives: DataFrame, recordings: DataFrame, samples: DataFrame, root: str) -> DataFrame:
    """Ingest each newly listed archive once, as listings arrive; returns the day table.

    ``archives`` is the listing as a stream; ``recordings`` and ``samples``
    are the decoded data to draw from.  Recordings already taken in earlier
    batches are skipped, so a listing seen twice is ingested once, and a
    replayed batch re-ingests the same archives into the same partitions.
    """
    spark = samples.sparkSession

    def take(batch: DataFrame, batch_id: int) -> None:
        ingest_new_archives(batch, batch_id, recordings, samples, root)

    ensure_checkpoint_dir(spark)
    run_until_caught_up(archives, f"{root}/_checkpoint", take)
    return stream_day_table(spark, root)
