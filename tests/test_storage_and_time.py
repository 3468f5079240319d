"""Export times in any session zone, refused file schemes, and streams over tables of several files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrotel import queries as q
from hydrotel.session import local_path
from hydrotel.sinks.csv_files import time_text
from tests.conftest import data_dir


def test_export_times_ignore_the_session_zone(spark):
    times = spark.sql("select timestamp_ntz'2024-03-31 02:30:00' as Time union all "
                      "select timestamp_ntz'2024-03-31 02:30:00.1' union all select null")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Madrid"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = {r[0] for r in times.select(time_text()).collect()}
            assert found == {"2024-03-31 02:30:00.000000", "2024-03-31 02:30:00.100000", None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_mounted_folders_are_written_by_python():
    assert local_path("file:///a/b") == local_path("/a/b") == "/a/b"
    for path in ("hdfs://nn/x", "s3a://bucket/x", "viewfs:/x"):
        with pytest.raises(ValueError):
            local_path(path)


def test_streams_read_tables_of_several_files(spark):
    folder = data_dir("sf0.001")
    parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    spark.read.parquet(f"{folder}/sensor_samples.parquet").repartition(3).write.parquet(f"{parts}/sensor_samples.parquet")
    assert len(os.listdir(f"{parts}/sensor_samples.parquet")) > 3
    rows = lambda where: sorted(map(str, q.day_status_stream(spark, where).select(F.struct("*")).collect()))
    assert rows(parts) == rows(folder)
