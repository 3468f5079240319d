"""Physical plans of the read-only queries: nothing that funnels all rows into one task.

A window or sort without partitioning shows as a single-partition exchange,
a row-at-a-time Python UDF as BatchEvalPython, and a join without keys as a
cartesian product or nested-loop join.  None may appear.
"""

import pytest

from hydrotel import queries as q
from tests.conftest import data_dir

FORBIDDEN = ("SinglePartition", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [q.channel_matrix, q.hydraulic_force, q.parse_time_channels], ids=lambda f: f.__name__)
def test_copies_meet_before_they_are_dropped(spark, query):
    """No task holds a lookup of all samples in its part of the files."""
    plan = _plan(query(spark, data_dir("sf0.001")))
    scan = plan.index("Scan parquet") if "Scan parquet" in plan else plan.index("FileScan parquet")
    samples = max(plan.rfind("FileScan parquet [recording_id"), plan.rfind("FileScan parquet [unit"), scan)
    assert "Aggregate" not in plan[plan.rfind("Exchange", 0, samples):samples]


def test_channel_health_does_not_sort_its_widened_rows(spark):
    plan = _plan(q.channel_health(spark, data_dir("sf0.001")))
    last_window = plan.index("Window [")
    assert "Sort [" not in plan[plan.rfind("Aggregate(", 0, last_window):last_window]


def test_recording_files_are_written_after_one_shuffle_of_their_samples(spark):
    from hydrotel.sinks import csv_files
    from hydrotel.tables import read_table

    recordings, samples = (read_table(spark, data_dir("sf0.001"), name) for name in ("recordings", "sensor_samples"))
    plan = _plan(csv_files.export_recording_csv(csv_files.recording_csv_lines(recordings, samples), "/tmp/unused"))
    assert "hashpartitioning(path" not in plan
    assert plan[:plan.index("Window [")].count("Exchange") == 0


def test_daily_csv_lines_read_the_channels_once_and_the_times_twice(spark):
    """Minutes are counted first to number the lines; headers come with the samples."""
    from hydrotel.sinks import csv_files
    from hydrotel.tables import read_table

    plan = _plan(csv_files.daily_csv_lines(read_table(spark, data_dir("sf0.001"), "sensor_samples")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sorted("Potencia" in line for line in scans) == [False, True]


def test_running_periods_read_and_shuffle_their_samples_once(spark):
    """Copies, neighbours and periods are all found where an hour's samples lie."""
    periods = q.running_periods(spark, data_dir("sf0.001"))
    periods.collect()
    plan = _plan(periods).partition("== Initial Plan ==")[0]  # Spark finds repeated exchanges while it runs
    assert len([line for line in plan.splitlines() if "FileScan" in line and "recorded_at" in line]) == 1
    assert plan.count("ReusedExchange") == 1
