"""License scan: exact license names, and short notices with a few typing errors.

A notice that may differ by k edits is cut into k + 1 pieces; by the pigeonhole
principle at least one piece stands unchanged in every such occurrence.  Finding
the pieces is plain substring search.  Only around a found piece does the regex
library match the whole notice with at most k errors and report the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from .words import WORD_BYTES, text_function

#: Word sequences that name a license.
NAMES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
#: Short notices, in lower-case words, with their labels.
NOTICES = {
    b"permission is hereby granted free of charge to any person obtaining a copy": "mit",
    b"released under the mit license": "mit",
    b"licensed under the apache license version 2 0": "apache",
    b"licensed under the gnu general public license": "gpl",
    b"redistribution and use in source and binary forms": "bsd",
    b"licensed under cc by": "cc-by",
    b"licensed under the creative commons attribution": "cc-by",
    b"subject to the terms of the mozilla public license": "mpl",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

LICENSES = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                    ("edits", pa.int64())])))])


def seeds(notice: bytes, edits: int) -> list[tuple[int, bytes]]:
    """The notice cut into edits + 1 pieces of about equal length, with their offsets."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class Notice:
    def __init__(self, text: bytes, label: str):
        self.text, self.label, self.edits = text, label, len(text) // CHARACTERS_PER_EDIT
        self.seeds = seeds(text, self.edits)
        self.pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(text, literal_spaces=True), self.edits))

    def search(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of occurrences that don't overlap, in order."""
        places = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = text.find(seed, at + 1)
        upto = 0
        for place in sorted(places):
            start = max(place - self.edits, upto, 0)
            found = self.pattern.search(text, start, place + len(self.text) + self.edits)
            if found and found.end() > upto:
                upto = found.end()
                yield found.start(), found.end(), sum(found.fuzzy_counts)


_notices: list[Notice] = []


def find_licenses(text: bytes | None) -> dict:
    words = text.translate(WORD_BYTES).split() if text else []
    line = b" ".join(words)
    padded = b" " + line + b" "
    places, labels = [], set()
    for name, label in NAMES.items():
        at = padded.find(b" " + name + b" ") if b"license" in line else -1
        while at >= 0:
            places.append(line.count(b" ", 0, at))
            labels.add(label)
            at = padded.find(b" " + name + b" ", at + 1)
    if not _notices:
        _notices.extend(Notice(notice, label) for notice, label in NOTICES.items())
    found = [{"label": notice.label, "first_word": line.count(b" ", 0, start),
              "last_word": line.count(b" ", 0, max(end - 1, 0)), "edits": edits, "share": 1 - edits / len(notice.text)}
             for notice in _notices for start, end, edits in notice.search(line)]
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": sorted(labels),
            "labels": sorted(labels | {x["label"] for x in found}),
            "score": 1.0 if places else max((x["share"] for x in found), default=0.0),
            "notices": [{k: v for k, v in x.items() if k != "share"} for x in found]}


def licenses_in(text: Column) -> Column:
    """A struct of the license names and notices in a text; places count words from 0.

    score is 1 for an exact name, else the share of characters that the best
    notice has right, else 0.
    """
    return text_function(LICENSES, lambda: lambda texts: pa.array([find_licenses(t) for t in texts], LICENSES))(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and the fields of `licenses_in` for every document; a null text has no words.

    Other columns are neither read nor returned.
    """
    return docs.select("doc_id", licenses_in(docs["text"]).alias("licenses")).select("doc_id", "licenses.*")
