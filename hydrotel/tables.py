"""Reading the telemetry tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "turbine_units", "upload_archives", "archive_members", "recordings", "sensor_samples",
    "csv_export_lines", "ledger_entries", "report_files", "unit_cursors", "archive_picks",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
