"""Streams fed in several files and restarts give the batch result over all rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hydrotel.operators import fatigue as fat
from hydrotel.operators import quality
from hydrotel.session import ensure_checkpoint_dir
from hydrotel.streaming import jobs
from hydrotel.streaming.versioned import file_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _split(table, parts, folder, name):
    """Write ``table`` as ``parts`` files in ``folder``, rows in their stored order."""
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def split_samples():
    """sensor_samples in three files sorted by recording, so later files add rows to earlier days."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "sensor_samples.parquet")).sort_by("recording_id")
    staging = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    return staging, _split(table, 3, staging, "samples")


def _feed(paths, count):
    """A fresh source folder holding the first ``count`` files (hard links of the split)."""
    folder = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    for p in paths[:count]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def _add(folder, paths, count):
    for p in paths[:count]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _run_in_steps(spark, paths, job, max_files=None):
    """Run ``job`` on two files, then again after the third arrives, and once more with nothing new."""
    ensure_checkpoint_dir(spark)
    source = _feed(paths, 2)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job(file_stream(spark, source, "*.parquet", max_files), root)
    _add(source, paths, 3)
    job(file_stream(spark, source, "*.parquet", max_files), root)
    return job(file_stream(spark, source, "*.parquet", max_files), root)


def _all_samples(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "sensor_samples.parquet"))


@pytest.mark.parametrize("max_files", [None, 1])
def test_day_status_stream_equals_batch(spark, split_samples, max_files):
    _, paths = split_samples
    got = _run_in_steps(spark, paths, jobs.day_status_stream, max_files)
    want = quality.day_completeness(_all_samples(spark)).drop("first_time")
    cols = ["unit", "day", "n_samples", "last_time", "is_complete"]
    assert_same_rows(got.select(*cols), cols, _rows(want, cols))


def test_fatigue_results_stream_equals_batch(spark, split_samples):
    _, paths = split_samples
    got = _run_in_steps(spark, paths, jobs.fatigue_results_stream, 1)
    samples = _all_samples(spark)
    want = fat.threshold_counts(fat.days_with_samples(samples), fat.rainflow_cycles(samples), measure="Rango")
    cols = ["unit", "day", "threshold", "n_cycles", "is_placeholder"]
    assert_same_rows(got.select(*cols), cols, _rows(want, cols))


def test_a_replayed_batch_leaves_the_same_fatigue_counts(spark):
    ensure_checkpoint_dir(spark)
    samples = _all_samples(spark)
    first_half = F.coalesce(F.col("recorded_at") < F.lit("2024-03-15").cast("timestamp_ntz"), F.lit(False))
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    for batch, batch_id in ((samples.where(first_half), 0), (samples.where(~first_half), 1),
                            (samples.where(~first_half), 1)):
        jobs.refresh_fatigue_results(batch, batch_id, root, samples.schema)
    got = jobs.fatigue_results(spark, root)
    want = fat.threshold_counts(fat.days_with_samples(samples), fat.rainflow_cycles(samples), measure="Rango")
    cols = ["unit", "day", "threshold", "n_cycles", "is_placeholder"]
    assert_same_rows(got.select(*cols), cols, _rows(want, cols))
