"""One series per day from recordings and CSV exports, against a plain walk over its rows."""

import datetime as dt
import math

import pytest

from hydrotel import queries as q
from hydrotel.plans.merged_sources import daily_results_of, merge_sources
from hydrotel.schema import CHANNELS
from tests.brute import A_A, A_C, astm, reversals
from tests.conftest import data_dir


def plain_results(rows):
    """Daily results of (unit, Time, source order, channels) rows."""
    days = {}
    for unit, time, order, row in rows:
        days.setdefault((unit, time.date()), []).append((time, order, row))
    out = {}
    for key, samples in days.items():
        samples.sort(key=lambda s: s[:2])
        signal = [math.nan if s[2]["Frecuencia"] is None else s[2]["Frecuencia"] for s in samples]
        steps = list(zip(signal, signal[1:]))
        forces = [(i, (s[2]["Pres_Cerr_Alab"] * A_C - s[2]["Pres_Abr_Alab"] * A_A) * 20) for i, s in enumerate(samples)
                  if None not in (s[2]["Pres_Cerr_Alab"], s[2]["Pres_Abr_Alab"])]
        ranges = [c[1] for c in astm(reversals([f for f in forces if not math.isnan(f[1])]))]
        unknown = all(s[2]["Frecuencia"] is None for s in samples)
        state = lambda v: "Desconocido" if unknown else "Encendida" if v > 0 else "Apagada"
        recorded = sum(order[0] == 0 for _, order, _ in samples)
        out[key] = (recorded, len(samples) - recorded, samples[-1][0].time() >= dt.time(23, 59, 59),
                    sum(a == 0 and b > 0 for a, b in steps), sum(a > 0 and b == 0 for a, b in steps),
                    state(signal[0]), state(signal[-1]), *(sum(r >= t for r in ranges) for t in (14, 10.5, 7)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_days(spark, scale, tmp_path):
    folder = data_dir(scale)
    good = {r.recording_id for r in q.validate_recordings(spark, folder).collect()
            if r.reason not in ("unequal_channel_lengths", "no_time_channel")}
    rows = [(r.unit, r.recorded_at - dt.timedelta(hours=3), (0, r.recording_id, r.seq), r)
            for r in spark.read.parquet(f"{folder}/sensor_samples.parquet").collect() if r.recorded_at and r.recording_id in good]
    rows += [(r.unit, r.Time, (1, r.file_name, r.line_no), r) for r in q.csv_exports_to_day_samples(spark, folder).collect()]
    want = plain_results(rows)
    for _ in range(2):
        found = q.merged_sources_daily_job(spark, folder, root=str(tmp_path)).collect()
        assert {(r.unit, r.day): tuple(r[2:]) for r in found} == want and len(found) == len(want)
    assert spark.read.parquet(f"{tmp_path}/days").count() == len(rows)
    rejects = {(r.stage, r.source) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert rejects == {(r.stage, r.source) for r in q.quarantine_inputs(spark, folder).collect()}


def test_recordings_stand_before_exports_of_the_same_time(spark):
    """Made-up rows: at one moment two recordings say off and on, two exports say off and on."""
    time = dt.datetime(2024, 3, 1, 12)
    channels = ", ".join(f"{c} double" for c in CHANNELS)
    values = lambda signal: [signal if c == "Frecuencia" else 1.0 for c in CHANNELS]
    samples = spark.createDataFrame([("7", time + dt.timedelta(hours=3), rid, 0, *values(s)) for rid, s in ((10, 50.0), (9, 0.0))],
                                    f"unit string, recorded_at timestamp_ntz, recording_id long, seq long, {channels}")
    files = {"u7/b.csv": "50", "u7/B.csv": "0"}
    lines = [(name, n, line) for name, signal in files.items()
             for n, line in enumerate(("Time;Frecuencia", f"2024-03-01 12:00:00.000;{signal}"))]
    merged = merge_sources(samples, spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    row = daily_results_of(merged).collect()[0]
    assert (row.n_recorded, row.n_csv, row.starts, row.stops, row.first_state, row.last_state) == (2, 2, 2, 1, "Apagada", "Encendida")
