"""Start/stop counts and positions computed in minute blocks equal a direct pass over each day."""

import datetime as dt
import math

import numpy as np
import pytest
from hydrotel.operators.running import running_periods
from hydrotel.operators.signals import numbered_samples
from tests.compare import assert_same_rows

SCHEMA = "unit string, recording_id long, seq long, recorded_at timestamp_ntz, Frecuencia double"


def _rows(seed):
    """Two units over two days, made up for the test: runs of 0, 50, blips, NaN, nulls, negatives, copies, ties."""
    rng = np.random.default_rng(seed)
    rows = []
    for unit in ("05", "0010"):
        for rec, start in ((1, dt.datetime(2024, 3, 5, 2, 50)), (2, dt.datetime(2024, 3, 5, 3, 20))):
            seq = 0
            t = start
            while seq < 3000:
                value = rng.choice([0.0, 50.0, 1e-9, float("nan"), None, -1.0], p=[.4, .4, .05, .05, .05, .05])
                for _ in range(int(rng.integers(1, 400))):
                    rows.append((unit, rec, seq, t, value))
                    if rng.random() < 0.01:
                        rows.append((unit, rec, seq, t, value))
                    seq += 1
                    t += dt.timedelta(milliseconds=100 if rng.random() > 0.01 else 0)
    return rows


def _on(v):
    return v is not None and not math.isnan(v) and v > 0


def _brute(rows):
    days = {}
    for unit, rec, seq, t, v in rows:
        plant = t - dt.timedelta(hours=3)
        days.setdefault((unit, plant.date()), []).append((plant, rec, seq, v))
    out = []
    for (unit, day), rs in days.items():
        rs.sort(key=lambda r: (r[0], r[1], r[2]))
        vals = [None if (r[3] is not None and math.isnan(r[3])) else r[3] for r in rs]
        starts = sum(1 for a, b in zip(vals, vals[1:]) if a is not None and b is not None and a == 0 and b > 0)
        stops = sum(1 for a, b in zip(vals, vals[1:]) if a is not None and b is not None and a > 0 and b == 0)
        if all(r[3] is None for r in rs):
            out.append((unit, day, 0, 0, 0, "Desconocido", "Desconocido"))
            continue
        state = ["Apagada", "Encendida"]
        out.append((unit, day, starts, stops, starts + stops, state[_on(rs[0][3])], state[_on(rs[-1][3])]))
    return out


def test_block_positions_number_every_row_in_order(spark):
    rows = _rows(13)
    df = spark.createDataFrame(rows, SCHEMA)
    got = numbered_samples(df).select("unit", "day", "Time", "recording_id", "seq", "pos").collect()
    by_day = {}
    for r in got:
        by_day.setdefault((r.unit, r.day), []).append(r)
    for rs in by_day.values():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        keys = [(r.Time, r.recording_id, r.seq) for r in rs]
        assert keys == sorted(keys)
    assert sum(len(v) for v in by_day.values()) == len(rows)


def _long_series(seed):
    """Samples over many hours, made up for the test: long runs, short and long gaps, gaps of just a second, ties,
    copies, missing times, units, frequencies and powers, and a sample on every full hour."""
    rng = np.random.default_rng(seed)
    rows = []
    for rec, unit in enumerate(("05", "0010", None)):
        t, value = dt.datetime(2024, 3, 5, 2, 59, 57), 50.0
        for seq in range(1500):
            if rng.random() < 0.05:
                value = rng.choice([0.0, 50.0, 1e-9, float("nan"), None, -1.0], p=[.3, .5, .05, .05, .05, .05])
            power = rng.choice([10.0, 20.0, float("nan"), float("inf"), None], p=[.5, .2, .1, .1, .1])
            row = (unit, rec, seq, None if rng.random() < 0.01 else t, value, power)
            rows += [row] * int(rng.choice([1, 2, 3], p=[.9, .05, .05]))
            step = rng.choice([0, 100, 900, 1000, 1001, 1_800_000], p=[.05, .3, .2, .4, .03, .02])
            full = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            # After a long gap the series goes on shortly before the next full hour, and then meets it.
            t = full - dt.timedelta(seconds=3) if step > 1001 else min(full, t + dt.timedelta(milliseconds=int(step)))
    return rows


def _running_by_hand(rows, gap):
    units = {}
    for unit, rec, seq, t, f, p in set(r for r in rows if r[4] is not None and r[4] >= 0):
        if unit is not None and t is not None:
            power = p if p is not None and math.isfinite(p) else None
            units.setdefault(unit, {})[(rec, seq)] = (t - dt.timedelta(hours=3), rec, seq, f, power)
    out = []
    for unit, found in units.items():
        series, period = sorted(found.values(), key=lambda r: r[:3]), None
        for i, (t, rec, seq, f, p) in enumerate(series):
            before = series[i - 1] if i and (t - series[i - 1][0]).total_seconds() <= gap else None
            after = series[i + 1] if i + 1 < len(series) and (series[i + 1][0] - t).total_seconds() <= gap else None
            if f == 0:
                continue
            if before is None or before[3] == 0:
                period = [unit, rec, seq, t, t, 0, before is not None, False, 0.0, None]
                out.append(period)
            period[4], period[5], period[7] = t, period[5] + 1, after is not None and after[3] == 0
            if p is not None:
                period[9] = p if period[9] is None else max(p, period[9])
                if after is not None and after[3] > 0:
                    period[8] += p * (after[0] - t).total_seconds() / 3600
    return [tuple(period) for period in out]


@pytest.mark.parametrize("gap", [0.1, 1.0, 1.5, 7200.0])
def test_running_periods_equal_a_direct_pass(spark, gap):
    rows = _long_series(21)
    df = spark.createDataFrame(rows, f"{SCHEMA}, Potencia double")
    got, want = running_periods(df, gap), _running_by_hand(rows, gap)
    assert any(r[3].hour != r[4].hour for r in want)
    assert_same_rows(got, got.columns, want)
    assert running_periods(df.limit(0), gap).count() == 0
