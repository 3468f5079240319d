"""Writing one file per key from the tasks that hold the key's rows.

Rows are hashed on their file path, so each file has exactly one writer,
and sorted within the task (an external sort that spills), so a writer
sees its file's rows in order and streams them out one Arrow batch at a
time; memory use does not grow with the file.  Every file is written under
a temporary name next to its target and renamed once complete, so a task
that is retried or run twice replaces a partial file instead of appending
to it.  Paths must be on storage that every executor mounts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hydrotel.session import local_path

MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_bytes", T.LongType()),
])


def segments(column: pa.Array) -> list[tuple[int, int]]:
    """``(start, end)`` of each run of equal consecutive values."""
    n = len(column)
    if n == 0:
        return []
    if n == 1:
        return [(0, 1)]
    change = pc.not_equal(column.slice(1), column.slice(0, n - 1)).fill_null(True)
    cuts = [i + 1 for i in pc.indices_nonzero(change).to_pylist()]
    bounds = [0, *cuts, n]
    return list(zip(bounds[:-1], bounds[1:]))


class StagedFile:
    """A file written under a hidden temporary name and renamed into place on close."""

    def __init__(self, path: str, mode: str = "wb"):
        self.path = path
        folder, name = os.path.split(path)
        os.makedirs(folder, exist_ok=True)
        self.tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        self.handle = open(self.tmp, mode)

    def close(self) -> int:
        self.handle.close()
        size = os.path.getsize(self.tmp)
        os.replace(self.tmp, self.path)
        return size


def manifest_batch(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
    paths, counts, sizes = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())],
        names=MANIFEST.fieldNames())


def keyed_by_path(df: DataFrame, path_col: str, order: tuple[str, ...]) -> DataFrame:
    """Each path's rows in one task, sorted by path and then ``order``."""
    return df.repartition(path_col).sortWithinPartitions(path_col, *order)


def _text_writer(base: str, path_col: str, line_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: StagedFile | None = None
        current_path = None
        n = 0
        for batch in batches:
            done = []
            paths = batch.column(path_col)
            lines = batch.column(line_col).fill_null("")
            for a, b in segments(paths):
                p = paths[a].as_py()
                if p != current_path:
                    if current is not None:
                        done.append((current_path, n, current.close()))
                    current, current_path, n = StagedFile(os.path.join(base, p)), p, 0
                chunk = lines.slice(a, b - a).to_pylist()
                current.handle.write(("\n".join(chunk) + "\n").encode("utf-8"))
                n += b - a
            if done:
                yield manifest_batch(done)
        if current is not None:
            yield manifest_batch([(current_path, n, current.close())])
    return run


def write_text_files(lines: DataFrame, root: str, path_col: str = "path", order: tuple[str, ...] = ("line_no",),
                     line_col: str = "line", in_order: bool = False) -> DataFrame:
    """Write every distinct ``path``'s lines, in ``order``, to ``root/path``.

    Lazy: returns the manifest (path, lines, bytes), and the files are
    written when it is computed.  Use :func:`save_manifest` to run it once.
    With ``in_order`` each path's lines already come from one task in order.
    """
    staged = lines.select(path_col, line_col) if in_order else keyed_by_path(lines.select(path_col, *order, line_col), path_col, order)
    return staged.mapInArrow(_text_writer(local_path(root), path_col, line_col), MANIFEST)


def save_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Run the writes behind a manifest once, storing it as a table, and return the stored table."""
    manifest.write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.parquet(path)


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), keep_order: bool = False) -> DataFrame:
    """Store a result as Parquet and return it read back, cutting its lineage.

    With ``partition_by`` only the partitions present in ``df`` are replaced.
    """
    if partition_by:
        # Rebalancing lets AQE coalesce small partitions and split skewed ones
        # before the write, so a hot key does not leave one task writing alone.
        # It loses the order of rows, which some tables are stored for.
        w = ((df if keep_order else df.hint("rebalance", *partition_by)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    else:
        w = df.write.mode("overwrite")
    w.parquet(path)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
