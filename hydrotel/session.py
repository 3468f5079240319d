"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "hydrotel", extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    AQE re-plans joins and coalesces shuffle partitions at run time, and skew
    join splitting handles hot (unit, day) keys.  The session time zone is
    UTC; every timestamp in the model is zone-less anyway.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every job that writes intermediate or result tables without an explicit
    target writes below this folder, so that lost executors can be replaced
    and reruns find what earlier runs wrote.  On a cluster it must be shared
    storage, named when the session starts or by ``SparkContext.setCheckpointDir``.
    A single-machine session without it gets a temporary folder, which all of
    its tasks see.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hydrotel-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/hydrotel/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/DataFrame checkpoints land in the checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session has this setting inside, and its own one again afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries built inside remove their shuffle files as soon as they end.

    Otherwise these stay until the driver collects its garbage, and a job of many
    steps that stores each step's result needs the disk for all of them at once.
    """
    return _setting(spark, FREE_SHUFFLES, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run inside send rows to Python in batches of about 2 MB, unless the session sets a size.

    Otherwise a batch has 10,000 rows, however long their texts are, and each task
    holds several copies of it outside the heap and in its Python worker.
    """
    return _setting(spark, BATCH_BYTES, spark.conf.get(BATCH_BYTES, None) or "2m")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path.

    Files of other schemes can't be opened that way, so these are refused
    rather than written to a local folder of the same name.
    """
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    elif re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        raise ValueError(f"{path}: files are written by Python on the executors; name a folder that they mount")
    return os.path.abspath(path) if not path.startswith("/") else path
