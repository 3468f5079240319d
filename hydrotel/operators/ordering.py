"""Order-dependent work split into time blocks.

Positions within a day and comparisons with the previous sample are defined
over the whole (unit, day) in time order.  A plain window partitioned by
(unit, day) would put every sample of a day into one task, and one hot
unit-day could then hold a large share of all rows.  Here each day is cut
into blocks of consecutive time (one minute by default): windows run per
(unit, day, block), and a small per-block summary - one row per block -
carries counts and boundary values from one block to the next.  The sample
rows are shuffled once, on (unit, day, block); only the block summaries are
regrouped by day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.functions.clock import seconds_of_day

BLOCK = "_block"
DEFAULT_BLOCK_SECONDS = 60


def with_time_block(df: DataFrame, time: str = "Time", block_seconds: int = DEFAULT_BLOCK_SECONDS,
                    name: str = BLOCK) -> DataFrame:
    """Number the blocks of ``block_seconds`` within each day, in time order."""
    return df.withColumn(name, F.floor(seconds_of_day(time) / F.lit(block_seconds)).cast("int"))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "pos",
              blocks: Sequence[str] = (BLOCK,), sizes: DataFrame | None = None) -> DataFrame:
    """Exact 1-based position of every row within its key group, in ``order``.

    ``blocks`` must be constant on runs of consecutive rows in that order
    (for instance a time block).  Rows are numbered inside their block, and
    each block is offset by the sizes of the blocks before it.

    ``sizes`` has the number of rows ``_n`` of every block.  Without it the rows are
    counted as they are numbered, which shuffles rows with further columns twice.
    """
    part = [*keys, *blocks]
    # Rows with a null key cannot join their offset; stating that up front,
    # and reading each block's size off its last row number, lets the sizes
    # come from the same exchange as the numbering if all columns are needed for both.
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in part]))
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    if sizes is None:
        sizes = local.groupBy(*part).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, part)
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_off", "_local"))


def is_start(prev: Column, cur: Column) -> Column:
    """Off to on: previous value exactly 0, current above 0."""
    return (prev == 0) & (cur > 0)


def is_stop(prev: Column, cur: Column) -> Column:
    """On to off: previous value above 0, current exactly 0."""
    return (prev > 0) & (cur == 0)


def block_summaries(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    blocks: Sequence[str] = (BLOCK,), row_cols: Sequence[str] = (),
                    present: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Starts and stops of ``value`` between consecutive rows of the same block.

    Returns the rows, with their ``_start`` and ``_stop`` flags, and one summary row
    per (key, block).  A summary depends on its own block's rows only.
    """
    part = [*keys, *blocks]
    w = Window.partitionBy(*part).orderBy(*order)
    v = F.col(value)
    inside = (df.withColumn("_prev", F.lag(v).over(w))
              .withColumn("_start", is_start(F.col("_prev"), v))
              .withColumn("_stop", is_stop(F.col("_prev"), v)))
    o = _order_struct(order)
    first_row = F.min_by(F.struct(*[F.col(c) for c in row_cols]), o) if row_cols else F.lit(None)
    return inside, inside.groupBy(*part).agg(
        F.count_if(F.col("_start")).alias("_starts_in"),
        F.count_if(F.col("_stop")).alias("_stops_in"),
        F.min_by(v, o).alias("_first_v"),
        F.max_by(v, o).alias("_last_v"),
        first_row.alias("_first_row"),
        F.count(F.col(present or value)).alias("_present"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.col(order[0])).alias("_min_t"),
        F.max(F.col(order[0])).alias("_max_t"),
    )


def between_blocks(summary: DataFrame, keys: Sequence[str], blocks: Sequence[str] = (BLOCK,)) -> DataFrame:
    """Adds the flags of the transition into each block's first row from the last row before it."""
    wb = Window.partitionBy(*keys).orderBy(*blocks)
    return (summary.withColumn("_prev_last", F.lag("_last_v").over(wb))
            .withColumn("_b_start", F.coalesce(is_start(F.col("_prev_last"), F.col("_first_v")), F.lit(False)))
            .withColumn("_b_stop", F.coalesce(is_stop(F.col("_prev_last"), F.col("_first_v")), F.lit(False))))


def block_transitions(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                      blocks: Sequence[str] = (BLOCK,), row_cols: Sequence[str] = (),
                      present: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Starts and stops of ``value`` between consecutive rows of each key group.

    ``value`` must already be null for values that compare as neither 0
    nor above 0 (NaN in particular), so they break a transition.

    Returns ``(inside, blocks)``.  ``inside`` holds the rows whose previous
    row lies in the same block, with ``_prev`` and the ``_start``/``_stop``
    flags.  ``blocks`` holds one row per (key, block) with the in-block
    counts, the first and last value, the identity of the first row (the
    ``row_cols``), the count of non-null ``present`` values, and the flags of
    the transition into the block's first row from the last row of the previous block.
    """
    inside, summary = block_summaries(df, keys, order, value, blocks, row_cols, present)
    return inside, between_blocks(summary, keys, blocks)


def combine_blocks(summary: DataFrame, keys: Sequence[str], blocks: Sequence[str] = (BLOCK,)) -> DataFrame:
    """Per key group, from the summaries of all its blocks: what :func:`transition_counts` returns."""
    b = _order_struct(blocks)
    return between_blocks(summary, keys, blocks).groupBy(*keys).agg(
        (F.sum("_starts_in") + F.count_if(F.col("_b_start"))).alias("starts"),
        (F.sum("_stops_in") + F.count_if(F.col("_b_stop"))).alias("stops"),
        F.min_by("_first_v", b).alias("first_value"),
        F.max_by("_last_v", b).alias("last_value"),
        F.sum("_present").alias("n_present"),
        F.sum("_n").alias("n_rows"),
        F.min("_min_t").alias("first_time"),
        F.max("_max_t").alias("last_time"),
    )


def transition_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                      present: str | None = None, blocks: Sequence[str] = (BLOCK,)) -> DataFrame:
    """Per key group: starts, stops, first and last value, present-value count,
    row count and the least and greatest value of the first order column.

    ``present`` names a column counted for non-null values (NaN counts as a
    value); it tells whether a signal was recorded at all that day.
    """
    return combine_blocks(block_summaries(df, keys, order, value, blocks, present=present)[1], keys, blocks)
