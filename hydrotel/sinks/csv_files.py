"""Semicolon CSV exports: one file per unit-day, and one per recording.

Day files hold the day's samples in (Time, recording, seq) order with comma
decimals; recording files hold one recording's samples in recorded order
with point decimals.  Both are built as text lines in Spark and streamed to
their files by the keyed writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotel.operators.quality import validate_recordings
from hydrotel.operators.samples import KEY, with_plant_time
from hydrotel.operators.signals import numbered_samples
from hydrotel.schema import CHANNELS, TIME
from hydrotel.sinks.files import write_text_files

SEPARATOR = ";"


def time_text(time: str = TIME) -> Column:
    """Plant time to the microsecond, ``2024-03-31 02:30:00.100000``.

    Taken from the zone-less value's own text, since formatting functions
    would move it through the session's time zone.
    """
    text = F.col(time).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def number_text(value: Column, decimal_mark: str = ".") -> Column:
    """A double as text that reads back to the same value: empty for null, ``NaN`` for NaN."""
    text = value.cast("string")
    if decimal_mark != ".":
        text = F.translate(text, ".", decimal_mark)
    return F.when(value.isNull(), F.lit("")).when(F.isnan(value), F.lit("NaN")).otherwise(text)


def header_line(channels: tuple[str, ...] = CHANNELS) -> str:
    return SEPARATOR.join((TIME, *channels))


def sample_line(channels: tuple[str, ...] = CHANNELS, decimal_mark: str = ",") -> Column:
    parts = [time_text(), *[number_text(F.col(c), decimal_mark) for c in channels]]
    return F.concat_ws(SEPARATOR, *parts)


def daily_csv_lines(samples: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Every line of every unit-day file: the header as line 0, then one line per sample in order."""
    # The header comes with a day's first sample.
    numbers = F.when(F.col("pos") == 1, F.array(F.lit(0).cast("long"), "pos")).otherwise(F.array("pos"))
    n = numbered_samples(samples, list(CHANNELS)).withColumn("line_no", F.explode(numbers))
    line = F.when(F.col("line_no") == 0, F.lit(header_line())).otherwise(sample_line(CHANNELS, decimal_mark))
    return n.select(*KEY, "line_no", line.alias("line"))


def day_csv_path(unit: Column | str = "unit", day: Column | str = "day") -> Column:
    """``u<unit>/YYYY-MM-DD.csv``: one folder per unit, one file per day."""
    u = F.col(unit) if isinstance(unit, str) else unit
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(F.lit("u"), u, F.lit("/"), F.date_format(d, "yyyy-MM-dd"), F.lit(".csv"))


def export_daily_csv(lines: DataFrame, root: str) -> DataFrame:
    """Write the unit-day files below ``root``; lazy manifest of (path, lines, bytes)."""
    return write_text_files(lines.withColumn("path", day_csv_path()), root)


def recording_csv_lines(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Lines of one CSV per usable recording: its channels in file order, shifted time, point decimals.

    A recording's columns are the time channel, renamed ``Time``, then its
    channels as the file lists them; undeclared channels are read from
    ``extra`` by name.  Copies of a sample are one row of the file.  The samples
    are shuffled once, by recording, and a recording's lines come together and in order.
    """
    ok = validate_recordings(recordings, samples).where("ok").select("recording_id")
    cols = F.filter("channel_names", lambda c: ~c.eqNullSafe(F.col("time_channel")))
    recs = (recordings.join(ok, "recording_id", "left_semi")
            .select("recording_id", "unit", recording_csv_path().alias("path"), cols.alias("_cols")))
    recording = Window.partitionBy("recording_id").orderBy("seq")
    values = F.map_from_arrays(F.array(*[F.lit(c) for c in CHANNELS]), F.array(*[F.col(c) for c in CHANNELS]))
    rows = (with_plant_time(samples).drop("unit").repartition("recording_id").join(recs, "recording_id")
            .withColumn("_before", F.lag(F.struct("seq")).over(recording)).where("not _before <=> struct(seq)"))

    def cell(name: Column) -> Column:
        undeclared = F.get(F.filter("extra", lambda e: e["name"] == name), 0)["value"]
        return number_text(F.coalesce(F.try_element_at(F.col("_m"), name), undeclared))

    def numbered(line_no: Column, line: Column) -> Column:
        return F.struct(line_no.cast("long").alias("line_no"), line.alias("line"))

    head = numbered(F.lit(0), F.concat_ws(SEPARATOR, F.lit(TIME), F.array_join("_cols", SEPARATOR)))
    body = numbered(F.col("seq") + 1, F.concat_ws(SEPARATOR, F.coalesce(time_text(), F.lit("")),
                                                  F.array_join(F.transform("_cols", cell), SEPARATOR, "")))
    # A usable recording has samples, and the header comes with the first.
    lines = F.when(F.col("_before").isNull(), F.array(head, body)).otherwise(F.array(body))
    return (rows.select("recording_id", "unit", "path", "seq", "_cols", "extra", "_before", values.alias("_m"), TIME)
            .select("recording_id", "unit", "path", F.inline(lines)))


def recording_csv_path() -> Column:
    """``u<unit>/<recording id>_<member stem>.csv``: recordings keep their stem, made unique by id."""
    stem = F.regexp_replace(F.element_at(F.split("member_path", "/"), -1), r"\.[^.]*$", "")
    return F.concat(F.lit("u"), F.col("unit"), F.lit("/"), F.col("recording_id").cast("string"),
                    F.lit("_"), stem, F.lit(".csv"))


def export_recording_csv(lines: DataFrame, root: str) -> DataFrame:
    """Write one file per recording below ``root``; lazy manifest of (path, lines, bytes).

    ``lines`` are those of :func:`recording_csv_lines`, not stored in between: they are written as they come.
    """
    return write_text_files(lines, root, in_order=True)
