"""Finds passages that several documents share, with compact windows over shingle hashes.

Take all subsequences of a text with at least `WIDTH` shingles.  Those with the same
smallest shingle form one compact window (left, centre, right): every subsequence
that holds the centre and stays within the bounds.  The windows are the nodes of a
Cartesian tree, and about 2 / WIDTH of the shingles are the centre of one.

A replaced, inserted or deleted word inside a passage costs at least SHINGLE_WORDS - 1
shingles, so a passage with enough matching shingles has room for one such change, and
one side of it is a run of at least `RUN` equal shingles.  Among the first WIDTH of
them is a centre that both texts have, and the SPAN shingles from there on are equal.
Documents therefore meet on the words that follow a centre, and no shared passage
depends on chance.  Where they meet, the texts are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hydrotel.session import ensure_checkpoint_dir, shuffles_freed, small_batches

from .near_duplicates import looked_up
from .shingles import SHINGLE_WORDS, shingle_hashes
from .words import mix, text_function

#: Passages have at least so many words.
PASSAGE_WORDS = 50
LEAST = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: So many shingles of a passage must be in the other text: a Jaccard similarity of 0.8 between equally long passages.
MATCHING = -(-2 * 80 * LEAST // 180)
#: Of a passage's matching shingles at least so many are in one run.
RUN = -(-MATCHING // 2)
#: Documents meet on SPAN equal shingles, which are the words of every SHINGLE_WORDS-th of them.
SPAN = RUN // SHINGLE_WORDS * SHINGLE_WORDS - SHINGLE_WORDS + 1
WIDTH = RUN - SPAN + 1
SPAN_WORDS = SPAN + SHINGLE_WORDS - 1
#: So many times the documents at a place are compared with one of them; then all that are left with all others there.
TURNS = 3
#: Pairs of texts with about so many shingles are compared together, by a hash table of 2 ** SLOT_BITS slots.
COMPARED, SLOT_BITS = 1 << 16, 18

_PLACES = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())]))
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_BOTH = pa.struct([("own", _PASSAGES), ("theirs", _PASSAGES)])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every `width` consecutive ones."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last position of all compact windows with at least `width` values.

    A zero ends a text.  Everything smaller than a window's centre is itself the
    centre of a window at least as wide, so the tree needs only the minima of
    `width` neighbours.
    """
    if len(values) < width:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(max(24, int(len(values)).bit_length()))
    placed = np.where(values == 0, np.uint64(0), (values >> bits << bits) | np.uint64(1) << bits) | np.arange(len(values), dtype=np.uint64)
    minima = window_minima(placed, width)
    minima = minima[np.concatenate([[True], minima[1:] != minima[:-1]])]
    centres = np.unique(minima & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    order, at = placed[centres].tolist(), centres.tolist()
    ends = np.flatnonzero(values == 0)
    first, last, stack = [0] * len(at), [0] * len(at), []
    for i, value in enumerate(order):
        while stack and order[stack[-1]] > value:
            last[stack.pop()] = at[i] - 1
        first[i] = at[stack[-1]] + 1 if stack else 0
        stack.append(i)
    for i in stack:
        last[i] = len(values) - 1
    first, last = np.array(first, np.int64), np.array(last, np.int64)
    if len(ends):
        text = np.searchsorted(ends, centres)
        first = np.maximum(first, np.where(text > 0, ends[text - 1] + 1, 0))
        last = np.minimum(last, np.where(text < len(ends), ends[np.minimum(text, len(ends) - 1)] - 1, len(values) - 1))
    good = (values[centres] != 0) & (last - first + 1 >= width)
    return centres[good], first[good], last[good]


def _places(texts: list[bytes | None]) -> pa.Array:
    """A hash of the SPAN_WORDS words from each window's centre on, and the first word's place; each hash once a text."""
    _, hashes, begin, end = shingle_hashes(texts)
    # One more place after each text for the zero that ends it.
    size = end - begin
    start = np.concatenate([[0], np.cumsum(size + 1)])
    shingles = np.zeros(start[-1], np.uint64)
    owner = np.repeat(np.arange(len(texts)), size)
    shingles[np.arange(size.sum()) + owner] = hashes[np.concatenate([np.zeros(0, np.int64), *map(np.arange, begin, end)])]
    centre, _, _ = compact_windows(np.where(shingles == 0, shingles, mix(shingles) | np.uint64(1)), WIDTH)
    text = np.searchsorted(start, centre, "right") - 1
    whole = centre + SPAN <= start[text] + size[text]
    centre, text = centre[whole], text[whole]
    key = np.zeros(len(centre), np.uint64)
    for step in range(0, SPAN, SHINGLE_WORDS):
        key = mix(key + shingles[centre + step])
    order = np.lexsort((centre, key, text))
    centre, text, key = centre[order], text[order], key[order]
    new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)]
    offsets = np.searchsorted(text[new], np.arange(len(texts) + 1))
    rows = pa.StructArray.from_arrays([pa.array(key[new].view(np.int64)), pa.array((centre - start[text])[new], pa.int32())],
                                      fields=list(_PLACES.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def _in_order(texts: list[bytes | None]) -> pa.Array:
    """The shingles of each text in order; 32 bits of each are enough to compare two texts."""
    _, hashes, begin, end = shingle_hashes(texts)
    return pa.array([hashes[a:b].astype(np.uint32).tobytes() for a, b in zip(begin, end)], pa.binary())


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts in one array, and where each text begins and the last one ends."""
    if not len(texts):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    texts = texts.cast(pa.binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) // 4
    return np.frombuffer(texts.buffers()[2] or b"", np.uint32, bounds[-1]), bounds


def _held(mine: np.ndarray, my_slots: np.ndarray, theirs: np.ndarray, their_slots: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Marks the values of `mine` that are in `theirs`, by a hash table of places in `theirs`; its old entries do no harm."""
    if not len(theirs):
        return np.zeros(len(mine), bool)
    table[their_slots] = np.arange(len(theirs), dtype=table.dtype)
    at = np.minimum(table[my_slots], len(theirs) - 1)
    held = theirs[at] == mine
    # Values whose slot another one took are looked up apart.
    lost = theirs[theirs[table[their_slots]] != theirs]
    unsure = np.flatnonzero(~held & (their_slots[at] == my_slots))
    held[unsure] = np.isin(mine[unsure], lost)
    return held


def _ranges(held: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of all passages of which enough shingles are marked."""
    known = np.concatenate([[0], np.cumsum(held, dtype=np.int32)])
    starts = np.flatnonzero(known[LEAST:] - known[:-LEAST] >= MATCHING)
    text = np.searchsorted(ends, starts, "right") - 1
    whole = starts + LEAST <= ends[text + 1]
    starts, text = starts[whole], text[whole]
    breaks = (np.diff(starts) > LEAST) | (np.diff(text) > 0)
    first, last = np.append(True, breaks)[:len(starts)], np.append(breaks, True)[:len(starts)]
    text = text[first]
    return text, starts[first] - ends[text], starts[last] - ends[text] + PASSAGE_WORDS


def shared_passages(own: pa.Array, other: pa.Array) -> pa.Array:
    """Word ranges of all passages in either text of a pair of which enough shingles occur in the other text.

    Many pairs are compared at once; a shingle's value holds the number of its pair.
    """
    sides = [_joined(own), _joined(other)]
    total, table = sides[0][1] + sides[1][1], np.zeros(1 << SLOT_BITS, np.int32)
    found, at = ([], []), 0
    while at < len(own):
        upto = max(int(np.searchsorted(total, total[at] + COMPARED, "right")) - 1, at + 1)
        pairs, values, slots, bounds = np.arange(upto - at, dtype=np.uint64), [], [], []
        for shingles, ends in sides:
            ends = ends[at:upto + 1]
            values.append(shingles[ends[0]:ends[-1]] | np.repeat(pairs << np.uint64(32), np.diff(ends)))
            slots.append(((values[-1] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.intp))
            bounds.append(ends - ends[0])
        for i, j in ((0, 1), (1, 0)):
            text, start, end = _ranges(_held(values[i], slots[i], values[j], slots[j], table), bounds[i])
            found[i].append((text + at, start, end))
        at = upto
    lists = []
    for parts in found:
        text, start, end = (np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], fields=list(_PASSAGES.value_type))
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(own) + 1)), pa.int32()), rows))
    return pa.StructArray.from_arrays(lists, fields=list(_BOTH))


@F.arrow_udf(from_arrow_type(_BOTH))
def _compare(own: pa.Array, other: pa.Array) -> pa.Array:
    """Passages of the first text that are in the second, and of the second that are in the first."""
    return shared_passages(own, other)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, other_id and passages: where a document repeats a passage of another one.

    Documents that share a passage are compared with the one among them with the
    smallest id, so n documents give about n rows; that one is listed as other_id.
    Those that repeat too little of it are compared with the others, so every document
    that shares a passage with any other is in a row.  Passages are word ranges in the
    document, at least PASSAGE_WORDS long; words are lower-cased (A-Z) runs of anything
    but ASCII white space.  Shorter and null texts share nothing, and neither do rows
    without an id.  Rows with the same id are the same document.  Other columns are
    neither read nor returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffles_freed(docs.sparkSession), small_batches(docs.sparkSession):
        return _repeated_passages(docs)


def _repeated_passages(docs: DataFrame) -> DataFrame:
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("doc"), "text")
    places = (texts.select("doc", F.explode(text_function(_PLACES, lambda: _places)(F.col("text"))).alias("p"))
              .select("doc", "p.*").repartition("key"))
    # Reading all columns on both sides of the join lets them share one shuffle.
    place = F.struct("doc", "at")
    several = (places.groupBy("key").agg(F.min(place).alias("least"), F.max(place).alias("most"))
               .where("least.doc <> most.doc").select("key"))
    met = places.join(several, "key").select("key", "doc", "at").checkpoint()
    wanted = looked_up(met.select("doc").distinct().checkpoint())
    sets = (texts.join(wanted, "doc").dropDuplicates(["doc"])
            .select("doc", text_function(pa.binary(), lambda: _in_order)(F.col("text")).alias("shingles")).checkpoint())

    # `left` are the places of documents not yet found in a passage there nor compared with all others there.
    left, compared = met, None
    for turn in range(TURNS + 1):
        chosen = left.groupBy("key").agg(F.min(place).alias("o")) if turn < TURNS else left.select("key", place.alias("o"))
        facing = (met.join(chosen, "key").where("doc <> o.doc")
                  .select("key", F.greatest(place, "o").alias("a"), F.least(place, "o").alias("b")))
        pairs = facing.select(F.col("a.doc").alias("doc"), F.col("b.doc").alias("other")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["doc", "other"], "left_anti")
        new = (pairs.join(sets.withColumnRenamed("shingles", "own_text"), "doc")
               .join(sets.select(F.col("doc").alias("other"), F.col("shingles").alias("other_text")), "other")
               .select("doc", "other", _compare("own_text", "other_text").alias("passages")).select("doc", "other", "passages.*").checkpoint())
        compared = new if compared is None else compared.union(new)
        if turn == TURNS:
            break
        within = lambda passages, at: F.exists(passages, lambda p: (p["start"] <= at) & (at + SPAN_WORDS <= p["end"]))
        shared = (facing.join(compared.where("size(own) + size(theirs) > 0"), (F.col("a.doc") == F.col("doc")) & (F.col("b.doc") == F.col("other")))
                  .select("key", F.explode(F.array(F.struct(F.col("a.doc").alias("doc"), within("own", F.col("a.at")).alias("found")),
                                                   F.struct(F.col("b.doc").alias("doc"), within("theirs", F.col("b.at")).alias("found")))).alias("s"))
                  .where("s.found").select("key", "s.doc"))
        done = shared.union(chosen.select("key", "o.doc")).distinct()
        left = left.join(done, ["key", "doc"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    return (compared.where("size(own) + size(theirs) > 0")
            .select(F.expr("if(size(own) > 0, doc, other)").alias("doc_id"), F.expr("if(size(own) > 0, other, doc)").alias("other_id"),
                    F.expr("if(size(own) > 0, own, theirs)").alias("passages")))
