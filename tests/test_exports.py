"""Exports read back to what was written; jobs rerun to the same tables."""

import datetime as dt
import math
import os
import struct
import tempfile
import xml.etree.ElementTree as ET
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrotel import queries as q
from hydrotel.functions import signals as sig
from hydrotel.schema import CHANNELS
from hydrotel.sinks import csv_files
from hydrotel.sinks.files import save_manifest
from tests.conftest import data_dir

SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _samples(spark, scale="odd"):
    return spark.read.parquet(os.path.join(data_dir(scale), "sensor_samples.parquet"))


def _value(text):
    if text == "":
        return None
    return float(text.replace(",", "."))


def test_daily_csv_files_hold_the_lines_in_order(spark):
    samples = _samples(spark, "sf0.001")
    root = _scratch("csv-")
    lines = csv_files.daily_csv_lines(samples)
    manifest = save_manifest(csv_files.export_daily_csv(lines, root + "/files"), root + "/manifest").collect()
    by_day = {}
    for r in lines.collect():
        by_day.setdefault((r.unit, r.day), []).append((r.line_no, r.line))
    assert len(manifest) == len(by_day)
    for (unit, day), rows in by_day.items():
        path = os.path.join(root, "files", f"u{unit}", f"{day:%Y-%m-%d}.csv")
        with open(path, encoding="utf-8") as fh:
            assert fh.read().splitlines() == [line for _, line in sorted(rows)]


def test_recording_csv_export_writes_one_file_per_usable_recording(spark):
    folder = data_dir("sf0.001")
    manifest = q.recording_csv_export(spark, folder).collect()
    usable = q.validate_recordings(spark, folder).where("ok").count()
    assert len(manifest) == usable
    assert all(r.n_rows >= 1 for r in manifest)


def _mat_by_hand(path, times, data):
    """A MAT level 5 file assembled independently: small-format names, ``data`` compressed."""
    def element(kind, payload):
        return struct.pack("<II", kind, len(payload)) + payload + b"\0" * (-len(payload) % 8)

    def small(kind, payload):
        return struct.pack("<HH", kind, len(payload)) + payload.ljust(4, b"\0")

    def matrix(name, rows, cols, values, small_name):
        flags = element(6, struct.pack("<II", 6, 0))
        dims = element(5, struct.pack("<ii", rows, cols))
        nm = small(1, name) if small_name else element(1, name)
        real = element(9, np.asarray(values, dtype="<f8").tobytes())
        return element(14, flags + dims + nm + real)

    head = b"made up for the test".ljust(116, b" ") + b"\0" * 8 + struct.pack("<H", 0x0100) + b"IM"
    n, c = data.shape
    t = matrix(b"time_epoch", 1, n, times, False)
    d = matrix(b"data", n, c, data.T.reshape(-1), True)
    with open(path, "wb") as fh:
        fh.write(head + t + element(15, zlib.compress(d)))


def _made_up_samples(spark):
    """Made up for the test: a day up to its last second with a tie, a copy and missing values, one that ends
    early, and rows without time or unit."""
    nan, end = float("nan"), dt.datetime(2024, 3, 6, 2, 59, 59)
    rows = [("05", 2, 0, end, 4.0), ("05", 1, 7, end, None), ("05", 1, 3, end - dt.timedelta(hours=9), nan),
            ("05", 1, 4, end - dt.timedelta(hours=8), 2.5), ("05", 1, 4, end - dt.timedelta(hours=8), 2.5),
            ("05", 2, 1, end + dt.timedelta(seconds=1), 5.0), ("05", 2, 2, None, 6.0), (None, 3, 0, end, 7.0)]
    samples = spark.createDataFrame(rows, "unit string, recording_id long, seq long, recorded_at timestamp_ntz, Potencia double")
    return samples.select("*", *[F.lit(1.0).alias(c) for c in CHANNELS if c != "Potencia"])


def test_daily_csv_lines_of_odd_rows(spark):
    samples = _made_up_samples(spark)
    lines = csv_files.daily_csv_lines(samples).orderBy("unit", "day", "line_no").collect()
    found = [(r.unit, f"{r.day}", r.line_no, ";".join(r.line.split(";")[:2])) for r in lines]
    assert found == [
        ("05", "2024-03-05", 0, "Time;Potencia"), ("05", "2024-03-05", 1, "2024-03-05 14:59:59.000000;NaN"),
        ("05", "2024-03-05", 2, "2024-03-05 15:59:59.000000;2,5"), ("05", "2024-03-05", 3, "2024-03-05 15:59:59.000000;2,5"),
        ("05", "2024-03-05", 4, "2024-03-05 23:59:59.000000;"), ("05", "2024-03-05", 5, "2024-03-05 23:59:59.000000;4,0"),
        ("05", "2024-03-06", 0, "Time;Potencia"), ("05", "2024-03-06", 1, "2024-03-06 00:00:00.000000;5,0")]
    assert csv_files.daily_csv_lines(samples.limit(0)).count() == 0


@pytest.mark.parametrize("force,k", [(150, 2.378599), (500, 4.064502), (941, 17.393604), (1000, 20.593453),
                                     (1500, 53.578892), (1700, 63.152342), (100, 2.3310), (1782, 65.1231)])
def test_k_factor_golden_values(spark, force, k):
    got = spark.range(1).select(sig.k_factor(F.lit(float(force))).alias("k")).first().k
    assert abs(got - k) < 5e-7


def test_k_factor_outside_the_curve_is_null(spark):
    r = spark.range(1).select(sig.k_factor(F.lit(99.9)).alias("a"), sig.k_factor(F.lit(1782.1)).alias("b"),
                              sig.k_factor(F.lit(float("nan"))).alias("c")).first()
    assert (r.a, r.b, r.c) == (None, None, None)


def test_recording_csv_files_hold_each_sample_by_channel_name(spark):
    folder = data_dir("sf0.001")

    def read(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    root = _scratch("rec-")
    lines = csv_files.recording_csv_lines(read("recordings"), read("sensor_samples"))
    manifest = save_manifest(csv_files.export_recording_csv(lines, root), root + "/_manifest").collect()
    samples = {(r.recording_id, r.seq): r for r in read("sensor_samples").collect()}
    checked = 0
    for m in manifest:
        rid = int(os.path.basename(m.path).split("_", 1)[0])
        with open(os.path.join(root, m.path), encoding="utf-8") as fh:
            text = fh.read().splitlines()
        header = text[0].split(";")
        assert header[0] == "Time"
        for k, line in enumerate(text[1:]):
            fields = line.split(";")
            sample = samples[(rid, k)]
            extra = {e["name"]: e["value"] for e in (sample.extra or [])}
            for name, field in zip(header[1:], fields[1:]):
                want = sample[name] if name in sample.asDict() else extra.get(name)
                got = None if field == "" else float(field)
                if want is None or (isinstance(want, float) and math.isnan(want)):
                    assert got is None or math.isnan(got)
                else:
                    assert got == want
            checked += 1
    assert checked > 0
