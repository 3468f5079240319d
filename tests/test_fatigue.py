import math

import numpy as np
import pytest

from hydrotel import queries as q
from tests import brute
from tests.brute import A_A, A_C, astm, reversals
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rainflow_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    expected = brute.all_cycles(folder)
    cols = ["unit", "day", "cycle_no", "Ciclos", "Rango", "Media", "ti", "ts"]
    assert_same_rows(q.rainflow_cycles(spark, folder), cols, expected)


def test_threshold_sets_are_nested(spark):
    folder = data_dir("sf0.01")
    rows = q.fill_empty_thresholds(spark, folder).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault((r.unit, r.day), {})[r.threshold] = r.n_cycles
    assert by_day
    for counts in by_day.values():
        assert counts[14.0] <= counts[10.5] <= counts[7.0]


def test_threshold_counts_agree_with_filter(spark):
    folder = data_dir("sf0.01")
    filt = q.delta_k_filter(spark, folder).groupBy("unit", "day", "threshold").count().collect()
    counts = {(r.unit, r.day, r.threshold): r["count"] for r in filt}
    for r in q.fill_empty_thresholds(spark, folder).collect():
        assert counts.get((r.unit, r.day, r.threshold), 0) == r.n_cycles
        assert r.is_placeholder == (r.n_cycles == 0)
        assert r.n_rows == max(1, r.n_cycles)


def test_peak_k_factor_in_range(spark):
    rows = q.cycle_peak_k_factor(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        if r.peak is not None and 100 <= r.peak <= 1782:
            assert r.K is not None and 2.0 < r.K < 66.0
        else:
            assert r.K is None


def _plateau_day(seed):
    """A unit-day at 10 Hz made up for the test: long force plateaus and gaps across minute boundaries."""
    import datetime as dt
    rng = np.random.default_rng(seed)
    levels, runs = [], []
    while sum(runs) < 4000:
        runs.append(int(rng.choice([1, 2, 3, 599, 600, 601, 1300])))
        levels.append(float(rng.integers(0, 5)))
    closing = np.repeat(levels, runs)[:4000]
    closing[rng.choice(4000, 20, replace=False)] = np.nan
    start = dt.datetime(2024, 3, 5, 3, 0, 0)
    rows = [("05", 1, i, start + dt.timedelta(milliseconds=100 * i), 0.0,
             None if (i % 997 == 0) else float(closing[i])) for i in range(4000)]
    return rows


def test_monthly_fatigue_summary_matches_brute_force(spark):
    folder = data_dir("odd")
    days = {(u, d) for (u, d) in brute.day_forces(folder)}
    per_month = {}
    for unit, day in days:
        key = (unit, day.replace(day=1))
        m = per_month.setdefault(key, [0, 0, 0.0, None, 0, 0, 0])
        m[0] += 1
    for unit, day, _, ciclos, rango, *_ in brute.all_cycles(folder):
        m = per_month[(unit, day.replace(day=1))]
        m[1] += 1
        m[2] += ciclos
        m[3] = rango if m[3] is None else max(m[3], rango)
        m[4] += rango >= 14.0
        m[5] += rango >= 10.5
        m[6] += rango >= 7.0
    expected = [(u, mo, *vals) for (u, mo), vals in per_month.items()]
    cols = ["unit", "month", "days", "n_rows", "sum_cycles", "max_range", "n_14", "n_10_5", "n_7"]
    assert_same_rows(q.monthly_fatigue_summary(spark, folder), cols, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phase_of_each_cycle(spark, scale):
    """Cycles by phase, each compared with every start and stop of its day."""
    folder = data_dir(scale)
    _, rows = duckdb_rows(
        f"SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE), Frecuencia, (Pres_Cerr_Alab * {A_C} - Pres_Abr_Alab * {A_A}) * 20.0 "
        "FROM sensor_samples WHERE recorded_at IS NOT NULL AND recording_id IN (SELECT recording_id FROM recordings "
        "WHERE len(list_distinct(channel_lengths)) <= 1 AND time_channel IS NOT NULL) "
        "ORDER BY unit, recorded_at, recording_id, seq", folder)
    days = {}
    for unit, day, signal, force in rows:
        days.setdefault((unit, day), []).append((signal, force))
    want = {}
    for (unit, _), samples in days.items():
        signal = [math.nan if s is None else s for s, _ in samples]
        moves = [k for k in range(1, len(signal)) if (signal[k - 1] == 0 and signal[k] > 0) or (signal[k - 1] > 0 and signal[k] == 0)]
        series = [(i, f) for i, (_, f) in enumerate(samples) if f is not None and not math.isnan(f)]
        for count, rng, _, ti, ts in astm(reversals(series), fs=1.0):
            phase = "transition" if any(ti < k <= ts for k in moves) else "running" if signal[int(ti)] > 0 else "stopped"
            row = want.setdefault((unit, phase), [0, 0.0, 0.0, 0.0])
            row[0] += 1
            for n, limit in enumerate((14, 10.5, 7), 1):
                row[n] += count * (rng >= limit)
    found = {(r.unit, r.phase): list(r[2:]) for r in q.fatigue_by_operation(spark, folder).collect()}
    assert found == want and {phase for _, phase in want} == {"transition", "running", "stopped"}
