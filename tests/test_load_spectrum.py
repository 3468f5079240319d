"""Cycle counts over a unit's whole history, against one sequential count."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from hydrotel import queries as q
from hydrotel.operators import load_spectrum as load
from tests.brute import A_A, A_C, astm, reversals
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def counted(points):
    for count, rng, mean, *_ in astm(points):
        yield (rng, mean), count


def totals(pairs):
    out = Counter()
    for key, count in pairs:
        out[key] += count
    return out


def test_classes_at_their_borders():
    values = np.array([0, 3.5, np.nextafter(3.5, 0), -0.1, -3.5, 1e9 * 3.5, np.nextafter(1e9 * 3.5, 0), 10.5])
    want = [math.floor(Fraction(v) / Fraction(3.5)) for v in values.tolist()]
    assert load.class_number(values, 3.5).tolist() == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spectrum_of_each_unit(spark, scale):
    folder = data_dir(scale)
    _, rows = duckdb_rows(
        f"SELECT unit, (Pres_Cerr_Alab * {A_C} - Pres_Abr_Alab * {A_A}) * 20.0 FROM sensor_samples "
        "WHERE recorded_at IS NOT NULL AND recording_id IN (SELECT recording_id FROM recordings "
        "WHERE len(list_distinct(channel_lengths)) <= 1 AND time_channel IS NOT NULL) "
        "ORDER BY unit, recorded_at, recording_id, seq", folder)
    series = {}
    for unit, force in rows:
        if force is not None and math.isfinite(force):
            series.setdefault(unit, []).append((len(series.get(unit, [])), force))
    want = Counter()
    for unit, values in series.items():
        points = reversals(values)
        for (rng, mean), count in counted(points):
            want[unit, math.floor(Fraction(rng) / Fraction(3.5)) * 3.5, math.floor(Fraction(mean) / 10) * 10.0] += count
    found = q.unit_load_spectrum(spark, folder).collect()
    assert {(r.unit, r.range_from, r.mean_from): r.cycles for r in found} == want and len(found) == len(want)
