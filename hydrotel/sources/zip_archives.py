"""ZIP archives on shared storage: member listings and extraction, run on executors.

Archives are listed by path only (their bytes are not loaded into rows);
each task opens its archives with the standard ``zipfile`` module and emits
one row per member, or one reject row when an archive cannot be opened.
The member rows have the shape of the ``archive_members`` table, so the
naming operators (``flat_member_names``) work on real archives unchanged.
Extraction streams each selected member to its flat name in a target
folder, under a temporary name renamed when complete, so retried tasks
replace partial files.
"""

from __future__ import annotations

import os
import shutil
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotel.session import local_path
from hydrotel.sinks.files import MANIFEST, StagedFile, manifest_batch

LISTING = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _lister(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            try:
                with zipfile.ZipFile(local_path(path)) as z:
                    members = [(path, i.filename, i.file_size, None) for i in z.infolist() if not i.is_dir()]
                rows.extend(members)
            except (zipfile.BadZipFile, OSError, EOFError) as exc:
                rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        if rows:
            cols = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                 pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.string())], names=LISTING.fieldNames())


def list_zip_members(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """One row per member of every archive below ``folder``; an unreadable archive gives one row with ``error``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    return files.mapInArrow(_lister, LISTING)


def members_and_rejects(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a listing into member rows and rejected archives (stage, source, reason)."""
    members = listing.where(F.col("error").isNull()).drop("error")
    rejects = listing.where(F.col("error").isNotNull()).select(
        F.lit("archive").alias("stage"), F.col("archive_path").alias("source"), F.col("error").alias("reason"))
    return members, rejects


def _extractor(base: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            archives = batch.column("archive_path").to_pylist()
            members = batch.column("member_path").to_pylist()
            names = batch.column("target").to_pylist()
            for archive, member, name in zip(archives, members, names):
                out = StagedFile(os.path.join(base, name))
                with zipfile.ZipFile(local_path(archive)) as z, z.open(member) as src:
                    shutil.copyfileobj(src, out.handle, 1 << 20)
                done.append((name, 1, out.close()))
            if done:
                yield manifest_batch(done)
    return run


def extract_members(selected: DataFrame, target: str) -> DataFrame:
    """Copy each selected member (``archive_path``, ``member_path``) to ``target``/``target`` name.

    ``selected`` also has a ``target`` column: the member's flat name,
    relative to ``target`` (for instance ``u<unit>/<flat name>``).  Lazy:
    returns the manifest (path, 1, bytes); members are copied when it is
    computed, spread over tasks by archive.
    """
    staged = selected.select("archive_path", "member_path", "target").repartition("archive_path")
    return staged.mapInArrow(_extractor(local_path(target)), MANIFEST)
