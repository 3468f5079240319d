"""Clock, day and file-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotel.schema import CLOCK_SHIFT_HOURS, DAY_CUTOFF, MATRIX_SUFFIX, REPORT_SUFFIX



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_clock(recorded_at: Column | str, hours: int = CLOCK_SHIFT_HOURS) -> Column:
    """Recorder time to plant time: subtract a fixed number of hours.

    No daylight saving applies.  Apply once: CSV exports and day matrices
    already carry shifted times.
    """
    return _col(recorded_at) - F.make_dt_interval(hours=F.lit(hours))


def epoch_seconds(time: Column | str) -> Column:
    """Fractional seconds from 1970-01-01 00:00:00 to a zone-less time.

    Applied to shifted times this is the clock stored in day matrices, which
    is not true Unix time.
    """
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(time)) / F.lit(1_000_000.0)


def seconds_of_day(time: Column | str) -> Column:
    """Whole seconds since midnight of a time's own day."""
    t = _col(time)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t)).cast("int")


def cutoff_seconds(cutoff: str = DAY_CUTOFF) -> int:
    """``HH:mm:ss`` as seconds since midnight."""
    h, m, s = (int(x) for x in cutoff.split(":"))
    return h * 3600 + m * 60 + s


def reaches_cutoff(last_time: Column | str, cutoff: str = DAY_CUTOFF) -> Column:
    """True when a day's last sample lies at or after the cutoff time of day."""
    return seconds_of_day(last_time) >= F.lit(cutoff_seconds(cutoff))


def day_file_stem(day: Column | str, unit: Column | str) -> Column:
    """``yyyy.MM.dd-u<unit>``: the common stem of a day's matrix and report files."""
    return F.concat(F.date_format(_col(day), "yyyy.MM.dd"), F.lit("-u"), _col(unit))


def matrix_file_name(day: Column | str, unit: Column | str) -> Column:
    return F.concat(day_file_stem(day, unit), F.lit(MATRIX_SUFFIX))


def report_file_name(day: Column | str, unit: Column | str) -> Column:
    return F.concat(day_file_stem(day, unit), F.lit(REPORT_SUFFIX))


def day_from_file_name(name: Column | str) -> Column:
    """The date written before the first ``-`` of a day-file name, or null.

    Year, month and day are separated by dots; month and day may have one
    or two digits.  Impossible dates give null.
    """
    head = F.substring_index(_col(name), "-", 1)
    parts = F.regexp_extract(head, r"^(\d{4})\.(\d{1,2})\.(\d{1,2})$", 0)
    return F.when(parts != "", F.try_to_date(parts, "yyyy.M.d"))


def unit_from_file_name(name: Column | str) -> Column:
    """The unit code between ``-u`` and the last dot of a day-file name, or null."""
    found = F.regexp_extract(_col(name), r"-u(.*)\.[^.]*$", 1)
    has = _col(name).rlike(r"-u.*\.[^.]*$")
    return F.when(has, found)
