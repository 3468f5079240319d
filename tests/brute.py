"""Plain-Python versions of the sequential computations, for comparison.

They read the sample table with DuckDB, sort each unit-day in Python and
work sample by sample, with no NumPy and no Spark.
"""

from __future__ import annotations

import math
from collections import defaultdict

from tests.compare import duckdb_rows

A_A = 1.4393018246862423
A_C = 1.7917176460887523


def day_forces(folder):
    _, rows = duckdb_rows(
        "SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE), recorded_at, recording_id, seq, "
        "Pres_Abr_Alab, Pres_Cerr_Alab FROM sensor_samples WHERE recorded_at IS NOT NULL", folder)
    days = defaultdict(list)
    for unit, day, t, rid, seq, po, pc in rows:
        days[(unit, day)].append((t, rid, seq, po, pc))
    out = {}
    for key, rs in days.items():
        rs.sort(key=lambda r: (r[0], r[1], r[2]))
        series = []
        for i, (_, _, _, po, pc) in enumerate(rs):
            if po is None or pc is None:
                continue
            f = (pc * A_C - po * A_A) * 20.0
            if math.isnan(f):
                continue
            series.append((i, f))
        out[key] = series
    return out


def reversals(series):
    collapsed = []
    for i, f in series:
        if not collapsed or collapsed[-1][1] != f:
            collapsed.append((i, f))
    if len(collapsed) <= 2:
        return collapsed
    kept = [collapsed[0]]
    for k in range(1, len(collapsed) - 1):
        a, b, c = collapsed[k - 1][1], collapsed[k][1], collapsed[k + 1][1]
        if (b > a and b > c) or (b < a and b < c):
            kept.append(collapsed[k])
    kept.append(collapsed[-1])
    return kept


def astm(points, fs=10.0):
    """Three-point rainflow on a list of (index, value), rewriting the list itself."""
    cycles = []
    stack = []
    for p in points:
        stack.append(p)
        while len(stack) >= 3:
            x = abs(stack[-1][1] - stack[-2][1])
            y = abs(stack[-2][1] - stack[-3][1])
            if x < y:
                break
            if len(stack) == 3:
                a, b = stack[0], stack[1]
                cycles.append((0.5, a, b))
                stack = stack[1:]
            else:
                a, b = stack[-3], stack[-2]
                cycles.append((1.0, a, b))
                stack = stack[:-3] + stack[-1:]
    for a, b in zip(stack, stack[1:]):
        cycles.append((0.5, a, b))
    return [(c, abs(a[1] - b[1]), (a[1] + b[1]) / 2, a[0] / fs, b[0] / fs) for c, a, b in cycles]


def all_cycles(folder):
    rows = []
    for (unit, day), series in day_forces(folder).items():
        for n, c in enumerate(astm(reversals(series)), start=1):
            rows.append((unit, day, n, *c))
    return rows


def flat_names(folder, suffix=None):
    """Sequential flat naming over all members of listed archives, unit by unit."""
    _, rows = duckdb_rows(
        "SELECT a.unit, m.archive_id, a.archive_name, m.member_path, m.size_bytes FROM archive_members m "
        "JOIN (SELECT DISTINCT archive_id, unit, archive_name FROM upload_archives) a USING (archive_id)", folder)
    if suffix is not None:
        rows = [r for r in rows if r[3].endswith(suffix)]
    by_unit = defaultdict(list)
    for r in rows:
        by_unit[r[0]].append(r)
    out = []
    for unit, rs in by_unit.items():
        rs.sort(key=lambda r: (r[2], r[3], r[4]))
        taken = set()
        for r in rs:
            base = r[3].rsplit("/", 1)[-1]
            stem, ext = (base.rsplit(".", 1)[0], "." + base.rsplit(".", 1)[1]) if "." in base else (base, "")
            name = base
            n = 1
            while name in taken:
                name = f"{stem}_{n}{ext}"
                n += 1
            taken.add(name)
            out.append((*r, name))
    return out
