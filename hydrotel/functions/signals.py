"""Signal expressions: hydraulic force, pressure difference, blade angle, K factor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotel.schema import (
    AREA_CLOSING, AREA_OPENING, BLADE_DEGREES_PER_PERCENT, DP_LOWER, DP_UPPER,
    FORCE_FACTOR, K_CURVE_FORCE, K_CURVE_K,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN becomes null.

    Spark orders NaN above every number, so ``NaN > 0`` is true; comparisons
    that must follow IEEE semantics go through this first.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite(c: Column | str) -> Column:
    """NaN and infinite values become null."""
    return F.when(F.abs(_col(c)) < F.lit(float("inf")), _col(c))


def hydraulic_force(opening: Column | str = "Pres_Abr_Alab", closing: Column | str = "Pres_Cerr_Alab",
                    area_opening: float = AREA_OPENING, area_closing: float = AREA_CLOSING,
                    factor: float = FORCE_FACTOR) -> Column:
    """Blade servo force in kN: ``(closing*A_c - opening*A_a) * 20``.

    The order of operations is kept so results match other tools bit for bit.
    Null in gives null, NaN in gives NaN.
    """
    return (_col(closing) * F.lit(area_closing) - _col(opening) * F.lit(area_opening)) * F.lit(factor)


def pressure_delta(opening: Column | str = "Pres_Abr_Alab", closing: Column | str = "Pres_Cerr_Alab") -> Column:
    """Closing minus opening chamber pressure, in bar."""
    return _col(closing) - _col(opening)


def outside_limits(dp: Column | str, upper: float = DP_UPPER, lower: float = DP_LOWER) -> Column:
    """True strictly outside ``[lower, upper]``; null for null or NaN input."""
    v = finite_or_null(dp)
    return F.when(v.isNotNull(), (v > F.lit(upper)) | (v < F.lit(lower)))


def blade_angle(position: Column | str = "Alabes") -> Column:
    """Blade position (percent of stroke) to degrees, with no offset added."""
    return _col(position) * F.lit(BLADE_DEGREES_PER_PERCENT)


def not_a_knot_spline(x: tuple[float, ...], y: tuple[float, ...]) -> list[tuple[float, float, float, float, float, float]]:
    """Piecewise cubic coefficients of the not-a-knot spline through (x, y).

    Returns one ``(x_lo, x_hi, a, b, c, d)`` per interval, with
    ``S(t) = a + b*(t - x_lo) + c*(t - x_lo)^2 + d*(t - x_lo)^3``.
    Solved once in the Spark driver process from the knots; the expression evaluating it
    runs inside the JVM.
    """
    xs = np.asarray(x, dtype=float)
    ys = np.asarray(y, dtype=float)
    n = len(xs)
    h = np.diff(xs)
    # Unknowns: second derivatives M_0..M_{n-1}.
    a = np.zeros((n, n))
    r = np.zeros(n)
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        r[i] = 6 * ((ys[i + 1] - ys[i]) / h[i] - (ys[i] - ys[i - 1]) / h[i - 1])
    # Not-a-knot: the third derivative is continuous at the second and the
    # second-to-last knots.
    a[0, 0], a[0, 1], a[0, 2] = h[1], -(h[0] + h[1]), h[0]
    a[n - 1, n - 3], a[n - 1, n - 2], a[n - 1, n - 1] = h[n - 2], -(h[n - 3] + h[n - 2]), h[n - 3]
    m = np.linalg.solve(a, r)
    pieces = []
    for i in range(n - 1):
        b = (ys[i + 1] - ys[i]) / h[i] - h[i] * (2 * m[i] + m[i + 1]) / 6
        pieces.append((float(xs[i]), float(xs[i + 1]), float(ys[i]), float(b),
                       float(m[i] / 2), float((m[i + 1] - m[i]) / (6 * h[i]))))
    return pieces


K_CURVE_PIECES = not_a_knot_spline(K_CURVE_FORCE, K_CURVE_K)


def k_factor(force: Column | str, pieces=K_CURVE_PIECES) -> Column:
    """K factor of a force through the calibration spline; null outside its knots."""
    f = finite_or_null(force)
    expr = None
    for lo, hi, a, b, c, d in pieces:
        t = f - F.lit(lo)
        value = F.lit(a) + t * (F.lit(b) + t * (F.lit(c) + t * F.lit(d)))
        cond = (f >= F.lit(lo)) & (f <= F.lit(hi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
