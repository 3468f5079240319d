"""Table layouts and the fixed constants of the telemetry model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 recorder channels in their canonical order.  A day matrix stores them
# positionally in exactly this order, so the order is part of the file format.
CHANNELS: tuple[str, ...] = (
    "Potencia", "Paletas", "Alabes", "Pres_Abr_Pal", "Pres_Cerr_Pal",
    "Pres_Abr_Alab", "Pres_Cerr_Alab", "Cont_Potencia", "Consigna_Pal",
    "Consigna_Pot", "Consigna_Alab", "Salto_Reg", "Velocidad", "Frecuencia",
    "ModoPotCon", "FaseDiv2",
)

# Name given to the time channel once it has been recognised.
TIME = "Time"

# Recorder clocks run a fixed 3 hours ahead of plant time (no daylight saving).
CLOCK_SHIFT_HOURS = 3

# Nominal sampling rate of the recordings, in Hz.
FS_HZ = 10.0

# A day is complete once its latest sample reaches this time of day.
DAY_CUTOFF = "23:59:59"

# Operating states written to the ledger: on, off, unknown.
STATE_ON = "Encendida"
STATE_OFF = "Apagada"
STATE_UNKNOWN = "Desconocido"

# Piston areas of the blade servo in square metres, pi*(D^2 - d^2)/4: bore 1.524 m,
# rods of 0.7 m (opening) and 0.2032 m (closing chamber).
AREA_OPENING = 1.4393018246862423
AREA_CLOSING = 1.7917176460887523
# Pressure (bar) times area (m^2) times this factor gives kN.
FORCE_FACTOR = 20.0

# Blade position (percent) to degrees: position * (37 - 10) / 100, no offset.
BLADE_DEGREES_PER_PERCENT = (37 - 10) / 100

# Limits drawn around the blade servo pressure difference, in bar.
DP_UPPER = 0.45
DP_LOWER = -0.45

# Range thresholds (kN) of the three deltaK tables, in report order.
DELTA_K_THRESHOLDS: tuple[float, ...] = (14.0, 10.5, 7.0)

# Calibration curve from hydraulic force (kN) to the K factor.
K_CURVE_FORCE: tuple[float, ...] = (100, 223, 446, 668, 891, 1114, 1337, 1560, 1782)
K_CURVE_K: tuple[float, ...] = (2.3310, 2.4703, 3.5059, 7.0554, 14.9381, 27.5506, 42.8325, 57.0152, 65.1231)

# Widths of the range and mean classes of a load spectrum.
RANGE_CLASS_KN = 3.5
MEAN_CLASS_KN = 10.0

# Steps of power (MW) and blade position (percent) that make up an operating point.
POTENCIA_STEP = 5
ALABES_STEP = 10

# File name suffixes.
MATRIX_SUFFIX = ".mat"
REPORT_SUFFIX = ".xlsx"

# Sheet names of a fatigue workbook: the cycle table, then one per threshold.
CYCLE_SHEET = "Conteo Rainflow"


def threshold_sheet(threshold: float) -> str:
    """Sheet name of a deltaK table, with the threshold printed shortest (14, 10.5, 7)."""
    return f"deltaK_{threshold:g}"


EXTRA_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
]))

CHANNEL_FIELDS = [T.StructField(c, T.DoubleType()) for c in CHANNELS]

# Day sample table: one row per decoded sample, partitioned by unit and day.
DAY_SAMPLES = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("Time", T.TimestampNTZType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    *CHANNEL_FIELDS,
    T.StructField("extra", EXTRA_TYPE),
])

LEDGER = T.StructType([
    T.StructField("Fecha", T.DateType()),
    T.StructField("Arranques", T.LongType()),
    T.StructField("Paradas", T.LongType()),
    T.StructField("Total", T.LongType()),
    T.StructField("Estado_Inicial", T.StringType()),
    T.StructField("Estado_Final", T.StringType()),
    T.StructField("Archivo", T.StringType()),
])

CYCLES = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("cycle_no", T.LongType()),
    T.StructField("Ciclos", T.DoubleType()),
    T.StructField("Rango", T.DoubleType()),
    T.StructField("Media", T.DoubleType()),
    T.StructField("ti", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
])

REJECTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("reason", T.StringType()),
])
