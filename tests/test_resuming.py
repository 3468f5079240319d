"""Jobs called again with the same folder add nothing twice, and what they store can be read."""

import pytest

from hydrotel import queries as q
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_summary_of_a_stage_without_inputs(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("recordings", "sensor_samples", "csv_export_lines"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name == "csv_export_lines" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.stage: r for r in q.run_summary(spark, str(tmp_path)).collect()}
    assert found.keys() == {"recording", "csv"} and (found["csv"].n_inputs, found["csv"].n_failed, found["csv"].failed) == (0, 0, [])
