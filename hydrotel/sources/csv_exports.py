"""Legacy semicolon CSV exports, given one row per text line.

Headers drift between files: the time column may be ``Time`` or ``TIME``,
channels may be reordered, missing or joined by extra ones, and the decimal
mark is a comma in some files and a point in others.  Each file's header is
read once; data lines are split by position and every channel is looked up
by name, so no file can shift values into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotel.schema import CHANNELS, EXTRA_TYPE

# Times are written already shifted, to the millisecond.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def parse_number(text: F.Column) -> F.Column:
    """A decimal number with either ``,`` or ``.`` as decimal mark; null when empty or unparseable."""
    return F.regexp_replace(text, ",", ".").try_cast("double")


def parse_time(text: F.Column) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` as a zone-less timestamp; null when it does not parse."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _canonical() -> F.Column:
    return F.array(*[F.lit(c) for c in CHANNELS])


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and where each known column sits (1-based, 0 if absent)."""
    h = lines.where(F.col("line_no") == 0).select("file_name", F.split("line", ";", -1).alias("header"))
    lowered = F.transform("header", lambda x: F.lower(x))
    h = h.withColumn("time_pos", F.array_position(lowered, "time").cast("int"))
    for c in CHANNELS:
        h = h.withColumn(f"_pos_{c}", F.array_position("header", c).cast("int"))
    extra_pos = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1))),
        lambda i: (i != F.col("time_pos")) & (i <= F.size("header"))
        & ~F.array_contains(_canonical(), F.get(F.col("header"), i - 1)))
    return h.withColumn("extra_pos", extra_pos)


def csv_file_profiles(lines: DataFrame) -> DataFrame:
    """Per file: time column, missing and extra channels, data lines and lines with a valid time."""
    h = headers(lines)
    data = lines.where(F.col("line_no") > 0).select("file_name", "line")
    joined = data.join(h.select("file_name", "time_pos"), "file_name")
    field = F.when(F.col("time_pos") > 0, F.get(F.split("line", ";", -1), F.col("time_pos") - 1))
    counts = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(parse_time(field)).alias("n_valid_time"))
    prof = h.select(
        "file_name",
        F.when(F.col("time_pos") > 0, F.get(F.col("header"), F.col("time_pos") - 1)).alias("time_column"),
        F.filter(_canonical(), lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.transform("extra_pos", lambda i: F.get(F.col("header"), i - 1)).alias("extras"),
    )
    out = prof.join(counts, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_name", "time_column", "missing", "extras",
                      F.coalesce("n_lines", zero).alias("n_lines"),
                      F.coalesce("n_valid_time", zero).alias("n_valid_time"))


def unit_of_file(file_name: F.Column) -> F.Column:
    """The unit code between a leading ``u`` and the first ``/`` of an export's path."""
    return F.when(file_name.rlike(r"^u[^/]*/"), F.regexp_extract(file_name, r"^u([^/]*)/", 1))


def csv_samples(lines: DataFrame) -> DataFrame:
    """Sample rows of every export line with a valid time, channels matched by name."""
    h = headers(lines)
    data = lines.where(F.col("line_no") > 0).withColumn("_f", F.split("line", ";", -1))
    j = data.join(h, "file_name")

    def field(pos: F.Column) -> F.Column:
        return F.get(F.col("_f"), pos - 1)

    t = F.when(F.col("time_pos") > 0, parse_time(field(F.col("time_pos"))))
    chans = [F.when(F.col(f"_pos_{c}") > 0, parse_number(field(F.col(f"_pos_{c}")))).alias(c) for c in CHANNELS]
    extra = F.transform("extra_pos", lambda i: F.struct(
        F.get(F.col("header"), i - 1).alias("name"), parse_number(field(i)).alias("value")))
    rows = j.select(
        "file_name", F.col("line_no").cast("long").alias("line_no"),
        unit_of_file(F.col("file_name")).alias("unit"),
        t.alias("Time"), *chans,
        F.when(F.size("extra_pos") > 0, extra).cast(EXTRA_TYPE).alias("extra"),
    ).where(F.col("Time").isNotNull())
    return rows.withColumn("day", F.to_date("Time")).select(
        "file_name", "line_no", "unit", "day", "Time", *CHANNELS, "extra")


def rejected_csv_files(lines: DataFrame) -> DataFrame:
    """Export files that yield no samples: no time column, or no line with a valid time."""
    prof = csv_file_profiles(lines)
    reason = (F.when(F.col("time_column").isNull(), F.lit("no time column in header"))
              .when(F.col("n_valid_time") == 0, F.lit("no parseable time")))
    return prof.select(F.lit("csv").alias("stage"), F.col("file_name").alias("source"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def missing_csv_channels(lines: DataFrame) -> DataFrame:
    """Canonical channels absent from each export's header, one row each."""
    prof = csv_file_profiles(lines)
    return prof.select("file_name", F.explode("missing").alias("channel"))


def union_recordings(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Decoded recordings and legacy exports stacked by column name into one sample table.

    Each row says where it came from (``tdms`` with the recording id, or
    ``csv`` with the file name) and its position there.
    """
    from hydrotel.operators.samples import day_samples

    tdms = (day_samples(samples)
            .withColumn("source", F.lit("tdms"))
            .withColumn("source_key", F.col("recording_id").cast("string"))
            .withColumn("position", F.col("seq").cast("long")))
    csv = (csv_samples(lines)
           .withColumn("source", F.lit("csv"))
           .withColumnRenamed("file_name", "source_key")
           .withColumnRenamed("line_no", "position"))
    cols = ["unit", "day", "Time", "source", "source_key", "position", *CHANNELS]
    return tdms.select(*cols).unionByName(csv.select(*cols), allowMissingColumns=True)
