"""Archives from raw bytes.  All recordings here are written by hand for the tests."""

import datetime as dt
import io
import math
import struct
import zipfile

import numpy as np
import pytest

from hydrotel.plans.raw_archives import raw_archives_job
from hydrotel.sources.tdms import NotTdms, read_first_group

START = dt.datetime(2024, 4, 3, 1, 30)
KINDS = {"f8": 10, "f4": 9, "i4": 3}


def text(value):
    return struct.pack("<I", len(value.encode())) + value.encode()


def encode(values):
    """Type number, bytes and index length of a channel's values."""
    if isinstance(values[0], str):
        ends = np.cumsum([len(v.encode()) for v in values]).astype("<u4")
        return 0x20, ends.tobytes() + "".join(values).encode()
    if isinstance(values[0], dt.datetime):
        parts = [(v - dt.datetime(1904, 1, 1)) // dt.timedelta(microseconds=1) for v in values]
        return 0x44, b"".join(struct.pack("<Qq", (p % 10**6 * 2**64 + 10**6 - 1) // 10**6, p // 10**6) for p in parts)
    array = np.array(values)
    return KINDS[array.dtype.str[1:]], array.tobytes()


def segment(channels, metadata=True):
    """One segment with channels given as (group, name): values."""
    groups = dict.fromkeys(group for group, _ in channels)
    objects = [(text("/"), None)] + [(text(f"/'{g}'"), None) for g in groups]
    objects += [(text(f"/'{g}'/'{n}'"), values) for (g, n), values in channels.items()]
    meta, raw = struct.pack("<I", len(objects)), b""
    for path, values in objects:
        meta += path
        if values is None:
            meta += struct.pack("<I", 0xFFFFFFFF)
        else:
            kind, data = encode(values)
            size = struct.pack("<Q", len(data)) if kind == 0x20 else b""
            meta += struct.pack("<IIIQ", 20 + len(size), kind, 1, len(values)) + size
            raw += data
        # One property on each object, which readers must step over.
        meta += struct.pack("<I", 1) + text("note") + struct.pack("<I", 0x20) + text("x")
    meta = meta if metadata else b""
    flags = 8 | (6 if metadata else 0)
    return struct.pack("<4sIIQQ", b"TDSm", flags, 4713, len(meta) + len(raw), len(meta)) + meta + raw


def channels(n, first=0, **others):
    times = [START + dt.timedelta(microseconds=100_001 * (first + i)) for i in range(n)]
    return {("Datos", "DateTime"): times, ("Datos", "Potencia"): np.arange(first, first + n) / 7,
            **{("Datos", k): v for k, v in others.items()}}


def archive(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name.replace("__", "/") + (".tdms" if "." not in name else ""), data)
    return out.getvalue()


def test_segments_and_groups():
    first = channels(3, Velocidad=np.array([1.5, math.nan, 2], "f4"), Modo=np.array([1, 2, 3], "i4"))
    data = segment(first | {("Otro", "x"): np.ones(5)}) + segment(channels(3, 3) | {("Datos", "Velocidad"): np.zeros(3, "f4"), ("Datos", "Modo"): np.zeros(3, "i4"), ("Otro", "x"): np.ones(5)}, metadata=False)
    found = read_first_group(data)
    assert list(found) == ["DateTime", "Potencia", "Velocidad", "Modo"]
    assert found["DateTime"].tolist() == [START + dt.timedelta(microseconds=100_001 * i) for i in range(6)]
    assert found["Potencia"].tolist() == [i / 7 for i in range(6)] and found["Modo"].tolist() == [1, 2, 3, 0, 0, 0]
    for broken in (b"", b"TDSx" + data[4:], data[:-1], data[:40], b"PK"):
        if broken:
            with pytest.raises(NotTdms):
                read_first_group(broken)


def test_archives_are_opened_once(spark, tmp_path):
    texts = ["2024-04-03 01:30:00.100", "", "2024-13-03 01:30:00.100", "03.04.2024"]
    good = segment(channels(4, Frecuencia=np.array([0, 50, math.nan, 50.0]), Temp=np.arange(4), Aceite=np.arange(4) / 2)
                   | {("Datos", "Temp"): np.arange(4, dtype="i4")})
    by_text = segment({("Datos", "TIME"): texts, ("Datos", "Potencia"): np.arange(4.0)})
    damaged = bytearray(archive(a=good))
    damaged[60] ^= 255
    rows = [
        ("7", 1, archive(d__a=good, b=by_text, **{"c.tdms_index": b"x", "LEEME.txt": b"y"})),
        ("7", 2, archive(uneven=segment(channels(3) | {("Datos", "Paletas"): np.ones(2)}), other=b"no recording",
                         timeless=segment({("Datos", "Potencia"): np.ones(2)}), never=segment({("Datos", "time"): ["", "x"]}))),
        ("8", 3, None), ("8", 4, archive(a=good)[:-30]), ("8", 5, bytes(damaged)), ("8", 6, archive())]
    table = spark.createDataFrame(rows, "unit string, archive_id long, content binary")
    for known in (table.where("archive_id > 1"), table, table):
        found = raw_archives_job(known, str(tmp_path)).orderBy("member_path", "seq").collect()
    assert [(r.archive_id, r.member_path, r.seq) for r in found] == [(1, "b.tdms", 0), *((1, "d/a.tdms", i) for i in range(4))]
    assert found[0].Time == dt.datetime(2024, 4, 2, 22, 30, 0, 100_000) and found[0].day == dt.date(2024, 4, 2)
    assert found[2].Time == START - dt.timedelta(hours=3) + dt.timedelta(microseconds=100_001)
    assert found[0].extra is None and [tuple(e) for e in found[4].extra] == [("Temp", 3.0), ("Aceite", 1.5)]
    assert math.isnan(found[3].Frecuencia) and found[3].Velocidad is None and found[3].Potencia == 2 / 7
    rejects = {(r.archive_id, r.member_path): (r.stage, r.reason.split(":")[0]) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert rejects.pop((5, None))[0] == "archive" == rejects.pop((4, None))[0]
    assert rejects == {(2, "uneven.tdms"): ("recording", "unequal_channel_lengths"), (2, "other.tdms"): ("recording", "not_tdms"),
                       (2, "timeless.tdms"): ("recording", "no_time_channel"), (2, "never.tdms"): ("recording", "no_valid_time"),
                       (3, None): ("archive", "no content")}
