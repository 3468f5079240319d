"""Uploaded archives as raw bytes: opened, their recordings decoded, samples stored by unit and day."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.utils import AnalysisException

from hydrotel.functions.clock import shift_clock
from hydrotel.operators.quality import NO_TIME_CHANNEL, NO_VALID_TIME, UNEQUAL_LENGTHS
from hydrotel.operators.samples import KEY
from hydrotel.schema import CHANNEL_FIELDS, CHANNELS, EXTRA_TYPE
from hydrotel.sinks.files import save_table
from hydrotel.sources.csv_exports import TIME_PATTERN, parse_time
from hydrotel.sources.tdms import NotTdms, read_first_group

ARCHIVE, RECORDING = "archive", "recording"
TIME_TEXT = re.compile(TIME_PATTERN)

# What opening archives gives: samples, or a row with the stage and reason of a failure.
DECODED = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("archive_id", T.LongType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("time_text", T.StringType()),
    *CHANNEL_FIELDS,
    T.StructField("extra", EXTRA_TYPE),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
])
OPENED = T.StructType([T.StructField("archive_id", T.LongType()), T.StructField("run", T.LongType())])
COLUMNS = (*KEY, "Time", "archive_id", "member_path", "seq", *CHANNELS, "extra")


def _extra_values(channels: dict[str, np.ndarray], n: int) -> pa.Array:
    """For each position, the (name, value) pairs of undeclared channels."""
    if not channels:
        return pa.nulls(n, _SCHEMA.field("extra").type)
    names = pa.array(list(channels) * n, pa.string())
    values = pa.array(np.column_stack([v.astype(float) for v in channels.values()]).ravel())
    pairs = pa.StructArray.from_arrays([names, values], fields=list(_SCHEMA.field("extra").type.value_type))
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(channels), pairs).cast(_SCHEMA.field("extra").type)


_SCHEMA = to_arrow_schema(DECODED)


def _batch(n: int, **columns) -> pa.RecordBatch:
    """Rows with the given columns, each a value or an array; the others are null."""
    full = [pa.nulls(n, f.type) if columns.get(f.name) is None
            else columns[f.name].cast(f.type) if isinstance(columns[f.name], pa.Array)
            else pa.repeat(pa.scalar(columns[f.name], f.type), n) for f in _SCHEMA]
    return pa.RecordBatch.from_arrays(full, schema=_SCHEMA)


def _recording(data: bytes, **origin) -> pa.RecordBatch:
    """The samples of one recording, or the reason why there are none."""
    def rejected(reason: str) -> pa.RecordBatch:
        return _batch(1, **origin, stage=RECORDING, reason=reason)

    try:
        channels = read_first_group(data)
    except NotTdms as exc:
        return rejected(f"not_tdms: {exc}")
    time = next((name for name in channels if name.lower() == "time" or name.lower().startswith("date")), None)
    if len({len(values) for values in channels.values()}) > 1:
        return rejected(UNEQUAL_LENGTHS)
    if time is None:
        return rejected(NO_TIME_CHANNEL)
    times = channels.pop(time)
    n = len(times)
    if not (any(map(TIME_TEXT.match, times)) if isinstance(times, list) else n and times.dtype.kind == "M"):
        return rejected(NO_VALID_TIME)
    numbers = {name: v for name, v in channels.items() if isinstance(v, np.ndarray) and v.dtype.kind != "M"}
    clock = {"time_text": pa.array(times, pa.string())} if isinstance(times, list) else {"recorded_at": pa.array(times)}
    return _batch(n, **origin, seq=pa.array(np.arange(n)), **clock,
                  **{name: pa.array(numbers.pop(name).astype(float)) for name in CHANNELS if name in numbers},
                  extra=_extra_values(numbers, n))


def _open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch of samples per recording.  An archive counts only if all its members are sound."""
    for batch in batches:
        for unit, archive_id, content in zip(*(batch[c] for c in ("unit", "archive_id", "content"))):
            origin = {"unit": unit.as_py(), "archive_id": archive_id.as_py()}
            try:
                if not content.is_valid:
                    raise zipfile.BadZipFile("no content")
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    # Reading a member to its end checks its sum.
                    members = [(i.filename, archive.read(i)) for i in archive.infolist()]
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError) as exc:
                yield _batch(1, **origin, stage=ARCHIVE, reason=str(exc) or type(exc).__name__)
                continue
            for path, data in members:
                if path.endswith(".tdms"):
                    yield _recording(data, **origin, member_path=path)


def open_archives(archives: DataFrame) -> DataFrame:
    """Samples of all recordings in ``archives`` (unit, archive_id, content), and a row for each failure.

    Failures have a ``stage`` (archive or recording) and a ``reason``.  Each task holds
    one archive's members at a time; Arrow batches are bounded by Spark's own limit on their bytes.
    """
    return archives.select("unit", "archive_id", "content").mapInArrow(_open_archives, DECODED)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def raw_archives_job(archives: DataFrame, root: str) -> DataFrame:
    """Opens the archives not opened by earlier runs below ``root``; returns all stored samples.

    Samples lie in ``root``/samples by unit and day, failures in ``root``/rejects.
    A run's archives are noted last.  If it fails before that, the next run has its
    number and replaces what it wrote, so no row is stored twice.
    """
    spark = archives.sparkSession
    opened = _read(spark, f"{root}/opened", OPENED)
    last = opened.agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    todo = archives.join(opened.select("archive_id"), "archive_id", "left_anti")
    time = shift_clock(F.coalesce("recorded_at", parse_time(F.col("time_text"))))
    rows = (open_archives(todo).withColumn("Time", time).withColumn("day", F.to_date("Time"))
            .withColumn("run", F.lit(run).cast("long")))
    rows = rows.where(F.col("Time").isNotNull() | F.col("stage").isNotNull())
    samples = save_table(rows, f"{root}/samples", (*KEY, "run"))
    todo.select("archive_id", F.lit(run).cast("long").alias("run")).write.mode("append").parquet(f"{root}/opened")

    failed = samples.where(F.col("day").isNull()).select("unit", "archive_id", "member_path", "stage", "reason")
    save_table(failed, f"{root}/rejects")
    return samples.where(F.col("day").isNotNull()).select(*COLUMNS)
