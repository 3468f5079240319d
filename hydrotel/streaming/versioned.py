"""Tables written once per micro-batch and read as their latest version per key.

``foreachBatch`` may run a batch again after a failure.  Every batch
writes its rows under its own ``batch`` partition with dynamic overwrite,
so a replay replaces exactly what the first attempt wrote, and the current
state of a key is its row from the highest batch that wrote it.

Reading would grow with the number of batches, so every hundredth batch first
condenses the table: the latest row of each key goes to a new folder, where the
following batches write too.  Readers turn to it by one small entry that is written
when the folder is complete.  If the job fails before that, the old folder
still holds everything, and the replayed batch condenses it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


BATCHES_TOGETHER = 100
FOLDERS = "folder long"


def _folder(spark: SparkSession, path: str) -> int:
    """Number of the folder that holds the table now."""
    try:
        return spark.read.schema(FOLDERS).parquet(f"{path}/folders").agg(F.max("folder")).first()[0] or 0
    except AnalysisException:
        return 0


def _turn_to(spark: SparkSession, path: str, folder: int) -> None:
    spark.createDataFrame([(folder,)], FOLDERS).write.mode("append").parquet(f"{path}/folders")


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def write_version(rows: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Store ``rows`` as the version written by ``batch_id``, replacing an earlier attempt of it.

    ``keys`` are the columns by which a later row replaces an earlier one.
    """
    spark = rows.sparkSession
    folder, current = batch_id // BATCHES_TOGETHER, _folder(spark, path)
    if folder > current:
        condensed = latest(read_versions(spark, path, rows.schema), keys)
        _write_batch(condensed, f"{path}/{folder}", folder * BATCHES_TOGETHER - 1)
    _write_batch(rows, f"{path}/{folder}", batch_id)
    if folder > current:
        _turn_to(spark, path, folder)


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored versions since the table was last condensed, with their ``batch``; empty before the first one."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(f"{path}/{_folder(spark, path)}")
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the highest batch that wrote it (without the ``batch`` column)."""
    values = [c for c in versions.columns if c not in (*keys, BATCH)]
    if not values:
        return versions.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in values])
    top = versions.groupBy(*keys).agg(F.max_by(packed, F.col(BATCH)).alias("_v"))
    return top.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*[c for c in versions.columns if c != BATCH])


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    """Process everything the source has now, in as many micro-batches as it takes, and stop.

    The checkpoint keeps the source position and any aggregation state, so
    the next call resumes after the last committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` matching ``pattern``, read as a stream.

    The schema is that of the files already there; files added later are
    picked up by the next run and must share it.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
