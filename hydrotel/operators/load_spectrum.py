"""Fatigue load spectrum of a unit's whole history.

Force cycles that build up over several days, such as one between a cold and a
warm season, are missed if each day is counted alone.  But a rainflow count runs
through its series in order, and a unit's history is too long for one task.  So
the history is cut into hours.  Each hour closes its inner cycles and passes on the
few reversal points that stay open; the open points of consecutive hours are
joined and closed again, for a month and then for all months.  Only ranges and
means of closed cycles are kept, counted by class.

What stays open in a piece are ranges that first grow and then shrink, so its
length follows the number of different force levels and not that of samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotel.functions.clock import epoch_seconds
from hydrotel.functions.signals import finite_or_null, hydraulic_force
from hydrotel.operators.rainflow import close_inner_cycles, count_cycles
from hydrotel.schema import MEAN_CLASS_KN, RANGE_CLASS_KN

PIECE_SECONDS = 3600
# Pieces joined at a time: about a month of hours, then everything.
PIECES_TOGETHER = 720
PIECE = "unit string, piece long, open array<double>, range_no array<long>, mean_no array<long>, cycles array<double>"
_ARROW = pa.schema([("unit", pa.string()), ("piece", pa.int64()), ("open", pa.list_(pa.float64())),
                    ("range_no", pa.list_(pa.int64())), ("mean_no", pa.list_(pa.int64())), ("cycles", pa.list_(pa.float64()))])


def class_number(value: np.ndarray, width: float) -> np.ndarray:
    """Number of the class ``[k * width, (k + 1) * width)`` that holds each value."""
    k = np.floor(value / width)
    # The quotient may round across a border.
    k = np.where(k * width > value, k - 1, k)
    return np.where((k + 1) * width <= value, k + 1, k).astype(np.int64)


class Classes:
    """Cycle counts by range and mean class."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []

    def add(self, range_no: np.ndarray, mean_no: np.ndarray, cycles: np.ndarray) -> None:
        self.parts.append(np.stack([range_no, mean_no, cycles], axis=1).astype(float))
        if len(self.parts) > 64:
            self.parts = [self.summed()]

    def add_cycles(self, first: np.ndarray, second: np.ndarray, cycles: np.ndarray | float) -> None:
        if len(first):
            self.add(class_number(np.abs(first - second), RANGE_CLASS_KN),
                     class_number((first + second) / 2, MEAN_CLASS_KN), np.broadcast_to(cycles, first.shape))

    def summed(self) -> np.ndarray:
        rows = np.concatenate(self.parts or [np.zeros((0, 3))])
        keys, place = np.unique(rows[:, :2], axis=0, return_inverse=True)
        return np.column_stack([keys, np.bincount(place.ravel(), rows[:, 2], len(keys))])


def _piece_row(unit: str | None, piece: int, points: np.ndarray, classes: Classes) -> dict:
    summed = classes.summed()
    return {"unit": unit, "piece": piece, "open": points, "range_no": summed[:, 0].astype(np.int64),
            "mean_no": summed[:, 1].astype(np.int64), "cycles": summed[:, 2]}


def _close_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece of sorted forces.  Only open points are carried from batch to batch."""
    current, points, classes = None, np.zeros(0), Classes()
    for batch in batches:
        unit = batch["unit"].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        changes = (np.diff(unit) != 0) | (np.diff(batch["piece"].to_numpy()) != 0)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(unit)] if len(unit) else []
        force = batch["force"].to_numpy()
        done = []
        for a, b in zip(cuts, cuts[1:]):
            key = (batch["unit"][a].as_py(), batch["piece"][a].as_py())
            if key != current:
                if current is not None:
                    done.append(_piece_row(*current, points, classes))
                current, points, classes = key, np.zeros(0), Classes()
            points, closed = close_inner_cycles(np.concatenate([points, force[a:b]]))
            classes.add_cycles(closed[:, 0], closed[:, 1], 1.0)
        if done:
            yield pa.RecordBatch.from_pylist(done, _ARROW)
    if current is not None:
        yield pa.RecordBatch.from_pylist([_piece_row(*current, points, classes)], _ARROW)


def _join_pieces(last: bool):
    """Joins the open points of a group's pieces; the last join also counts what stays open."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")
        classes = Classes()
        for row in pieces.itertuples():
            classes.add(row.range_no, row.mean_no, row.cycles)
        points = np.concatenate(pieces["open"].tolist())
        points, closed = close_inner_cycles(points)
        classes.add_cycles(closed[:, 0], closed[:, 1], 1.0)
        if last:
            cycles, a, b = count_cycles(np.arange(len(points)), points)
            classes.add_cycles(points[a], points[b], cycles)
            points = points[:0]
        return pd.DataFrame([_piece_row(pieces["unit"].iloc[0], pieces["piece"].iloc[0] // PIECES_TOGETHER, points, classes)])
    return run


def unit_load_spectrum(samples: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Cycles of each unit's hydraulic force over all its samples, by range and mean class.

    Samples are taken in (recorder time, recording, seq) order; those without a time
    or a finite force are left out.  ``range_from`` and ``mean_from`` are the lower
    borders of classes 3.5 and 10 kN wide.  Half cycles count 0.5.  A unit whose force
    never changes has no rows.
    """
    order = ("recorded_at", "recording_id", "seq")
    force = finite_or_null(hydraulic_force())
    rows = (samples.select("unit", *order, force.alias("force"))
            .where(F.col("recorded_at").isNotNull() & (F.abs("force") < F.lit(float("inf"))))
            .withColumn("piece", F.floor(epoch_seconds("recorded_at") / piece_seconds)))
    pieces = (rows.repartition("unit", "piece").sortWithinPartitions("unit", "piece", *order)
              .select("unit", "piece", "force").mapInArrow(_close_pieces, PIECE))
    months = pieces.groupBy("unit", F.floor(F.col("piece") / PIECES_TOGETHER)).applyInPandas(_join_pieces(False), PIECE)
    whole = months.groupBy("unit").applyInPandas(_join_pieces(True), PIECE)
    return (whole.select("unit", F.inline(F.arrays_zip("range_no", "mean_no", "cycles")))
            .select("unit", (F.col("range_no") * F.lit(RANGE_CLASS_KN)).alias("range_from"),
                    (F.col("mean_no") * F.lit(MEAN_CLASS_KN)).alias("mean_from"), "cycles"))
