"""Reads the channels of a TDMS recording from its bytes.

A file is a row of segments.  Each has a lead-in (28 bytes), perhaps metadata that
lists objects (groups and channels by path) and how many values each channel has
in the segment, and raw data: all values of the first channel, then of the next.  A
segment without metadata repeats the layout of the one before.
"""

from __future__ import annotations

import re
import struct

import numpy as np

LEAD_IN = 28
HAS_METADATA, NEW_OBJECTS, HAS_DATA, INTERLEAVED, BIG_ENDIAN = 1 << 1, 1 << 2, 1 << 3, 1 << 5, 1 << 6
NO_DATA, AS_BEFORE = 0xFFFFFFFF, 0
UNFINISHED = 0xFFFFFFFFFFFFFFFF
STRING, TIMESTAMP = 0x20, 0x44
#: Type numbers of the format and what NumPy calls them.
NUMBERS = {1: "i1", 2: "i2", 3: "i4", 4: "i8", 5: "u1", 6: "u2", 7: "u4", 8: "u8", 9: "f4", 10: "f8", 0x21: "?"}
TIME_PARTS = np.dtype([("fraction", "<u8"), ("seconds", "<i8")])
#: Timestamps count from 1904, everything else here from 1970.
SECONDS_1904_TO_1970 = 2_082_844_800
CHANNEL_PATH = re.compile(r"/'((?:[^']|'')*)'/'((?:[^']|'')*)'")


class NotTdms(ValueError):
    """The bytes are no TDMS file that can be read."""


class _Metadata:
    def __init__(self, data: bytes, at: int):
        self.data, self.at = data, at

    def number(self, kind: str = "<I") -> int:
        value, = struct.unpack_from(kind, self.data, self.at)
        self.at += struct.calcsize(kind)
        return value

    def text(self) -> str:
        size = self.number()
        self.at += size
        return self.data[self.at - size:self.at].decode("utf-8")

    def skip_property(self) -> None:
        self.text()
        kind = self.number()
        size = self.number() if kind == STRING else 16 if kind == TIMESTAMP else np.dtype(NUMBERS[kind]).itemsize
        self.at += size


def _values(data: bytes, at: int, kind: int, count: int, size: int) -> np.ndarray | list[str]:
    if at + size > len(data):
        raise NotTdms("raw data ends early")
    if kind == STRING:
        ends = np.frombuffer(data, "<u4", count, at).tolist()
        begin = at + 4 * count
        return [data[begin + a:begin + b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
    if kind == TIMESTAMP:
        parts = np.frombuffer(data, TIME_PARTS, count, at)
        # The fraction counts 2^-64 seconds; its upper bits are exact in a double.
        micros = np.rint((parts["fraction"] >> np.uint64(11)) * (1e6 / 2**53)).astype(np.int64)
        return (micros + (parts["seconds"] - SECONDS_1904_TO_1970) * 1_000_000).view("M8[us]")
    return np.frombuffer(data, np.dtype(NUMBERS[kind]).newbyteorder("<"), count, at)


def read_first_group(data: bytes) -> dict[str, np.ndarray | list[str]]:
    """The channels of the file's first group by name, in file order.

    Timestamps come as datetimes in microseconds, text as strings.  Raises
    :class:`NotTdms` for other files, interleaved or big-endian ones included.
    """
    try:
        return _read(data)
    except (struct.error, KeyError, UnicodeDecodeError, ValueError) as exc:
        raise exc if isinstance(exc, NotTdms) else NotTdms(f"unreadable metadata: {exc}") from exc


def _read(data: bytes) -> dict[str, np.ndarray | list[str]]:
    if data[:4] != b"TDSm":
        raise NotTdms("no TDSm tag")
    layout: dict[str, tuple[int, int, int]] = {}
    active: list[str] = []
    found: dict[str, list] = {}
    at = 0
    while at < len(data):
        tag, flags, _, length, raw_offset = struct.unpack_from("<4sIIQQ", data, at)
        if tag != b"TDSm" or flags & (INTERLEAVED | BIG_ENDIAN):
            raise NotTdms("a segment is damaged or of an unsupported layout")
        end = len(data) if length == UNFINISHED else at + LEAD_IN + length
        if flags & HAS_METADATA:
            meta = _Metadata(data, at + LEAD_IN)
            if flags & NEW_OBJECTS:
                active = []
            for _ in range(meta.number()):
                path, index = meta.text(), meta.number()
                if index not in (NO_DATA, AS_BEFORE):
                    kind, _, count = meta.number(), meta.number(), meta.number("<Q")
                    size = meta.number("<Q") if kind == STRING else count * (16 if kind == TIMESTAMP else np.dtype(NUMBERS[kind]).itemsize)
                    layout[path] = kind, count, size
                if path in active and index == NO_DATA:
                    active.remove(path)
                elif path not in active and index != NO_DATA:
                    active.append(path)
                if CHANNEL_PATH.fullmatch(path):
                    found.setdefault(path, [])
                for _ in range(meta.number()):
                    meta.skip_property()
        if flags & HAS_DATA:
            place = at + LEAD_IN + raw_offset
            chunk = sum(layout[path][2] for path in active)
            while chunk and place + chunk <= end:
                for path in active:
                    kind, count, size = layout[path]
                    found[path].append(_values(data, place, kind, count, size))
                    place += size
            if place < end:
                raise NotTdms("raw data ends early")
        at = end
    names = {path: CHANNEL_PATH.fullmatch(path).groups() for path in found}
    first = next(iter(names.values()), (None,))[0]
    return {names[path][1].replace("''", "'"): _joined(parts) for path, parts in found.items() if names[path][0] == first}


def _joined(parts: list) -> np.ndarray | list[str]:
    if parts and isinstance(parts[0], list):
        return [text for part in parts for text in part]
    return np.concatenate(parts) if parts else np.zeros(0)
