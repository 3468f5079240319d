"""Quality rules: a few countable faults, and a classifier trained on labelled texts.

The classifier is a logistic regression over hashed word n-grams and byte
n-grams.  A text's score is the average weight of its n-grams, turned into a
probability by a calibration fitted on labelled texts that were kept aside.
Scoring runs in Arrow batches and compares with fixed thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .words import (NOT_SPACE, SHARES, RangeHashes, Words, gram_hashes, mix, split_words, sum_ranges,
                    text_function)

BUCKETS = 1 << 16
BYTE_GRAM = 4
#: Texts with fewer words fail.
LEAST_WORDS = 50
#: Texts with a larger share of their words in repeated three-word windows fail.
MOST_REPEATED_PERCENT = 50
#: Texts with a lower probability of good quality are rejected.
LEAST_PROBABILITY = 0.5
#: Texts of about so many bytes are assessed at once; the arrays for them take some 40 times as much memory.
ASSESSED_BYTES = 1 << 19

QUALITY = pa.struct([
    *((name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("probability", pa.float64())])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.int64)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass
class QualityModel:
    """Weights by bucket for single words, word pairs and byte n-grams; slope and offset of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values of each text."""
    return sum_ranges(values, first[:-1], first[1:])


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    """Marks keys that occur at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _counts(words: Words, hashes: np.ndarray, ranges: RangeHashes) -> dict[str, np.ndarray]:
    data, doc, first = words.data, words.doc(), words.first
    characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data], dtype=np.int64)])
    salt = mix(np.arange(len(words.begin), dtype=np.uint64) + np.uint64(7))

    repeated = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        same = doc[2:] == doc[:-2]
        three = mix(mix(hashes[:-2] + salt[doc[:-2]]) + hashes[1:-1]) + hashes[2:]
        window = np.zeros(len(three), bool)
        window[same] = _is_repeated(mix(three[same]))
        for i in range(3):
            repeated[i:len(repeated) - 2 + i] |= window

    breaks = np.flatnonzero(data == 10)
    begin, end = breaks[:-1] + 1, breaks[1:]
    filled = np.searchsorted(words.starts, end) > np.searchsorted(words.starts, begin)
    begin, end = begin[filled], end[filled]
    owner = np.searchsorted(words.begin, begin, "right") - 1
    _, kinds = np.unique(mix(ranges(begin, end) + salt[owner]), return_index=True)
    lines = np.bincount(owner, minlength=len(words.begin))
    return {
        "n_words": np.diff(first), "word_chars": _per_text(characters[words.ends] - characters[words.starts], first),
        "n_symbols": sum_ranges(_SYMBOL[data], words.begin, words.end),
        "n_dup_lines": lines - np.bincount(owner[kinds], minlength=len(lines)),
        "n_repeat_words": _per_text(repeated.astype(np.int64), first)}


def _features(words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each kind of n-gram: the bucket at every position, and each text's range of positions."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    low, first = np.uint64(BUCKETS - 1), words.first
    return [((hashes & low).astype(np.int32), first[:-1], first[1:]),
            ((pairs & low).astype(np.int32) + BUCKETS, first[:-1], np.maximum(first[1:] - 1, first[:-1])),
            ((gram_hashes(words.data, BYTE_GRAM) & np.uint32(BUCKETS - 1)).astype(np.int32) + 2 * BUCKETS,
             words.begin, np.maximum(words.end + 1 - BYTE_GRAM, words.begin))]


def _gram_shares(text: bytes | None) -> dict:
    words = split_words([text], NOT_SPACE)
    buckets, shares = [], []
    for bucket, begin, end in _features(words, RangeHashes(words.data)(words.starts, words.ends)):
        b, n = np.unique(bucket[begin[0]:end[0]], return_counts=True)
        buckets.append(b)
        shares.append(n / max(n.sum(), 1))
    return {"bucket": np.concatenate(buckets).astype(np.int32).tobytes(),
            "share": np.concatenate(shares).astype(np.float32).tobytes()}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, epochs: int = 6) -> QualityModel:
    """Learns from documents with `quality` 0 or 1 in `labels`, at most half of `sample_rows` of each kind.

    The sample holds the labels with the lowest hash of doc_id.  Labels that are
    null or contradict each other are skipped, and so are null texts.  With no or
    only one kind of label every text gets the probability 1.
    """
    clean = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
             .select("doc_id", "quality", F.xxhash64("doc_id").alias("at")))
    good, poor = (clean.where(F.col("quality") == q).orderBy("at", "doc_id").limit(sample_rows // 2) for q in (1, 0))
    gram_shares = text_function(SHARES, lambda: lambda texts: pa.array([_gram_shares(t) for t in texts], SHARES))
    # The sample's size is bounded by a parameter, so it can be sent to every task.
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(good.unionByName(poor)), "doc_id")
            .select("at", "doc_id", "quality", gram_shares(F.col("text")).alias("grams")).collect())
    rows = sorted(rows, key=lambda r: (r["at"], r["doc_id"], r["grams"]["bucket"]))
    examples = [(np.frombuffer(r["grams"]["bucket"], np.int32), np.frombuffer(r["grams"]["share"], np.float32),
                 r["quality"]) for r in rows]
    weights = np.zeros(3 * BUCKETS, np.float32)
    if len({label for _, _, label in examples}) < 2:
        return QualityModel(weights, 0.0, 30.0)
    aside, taught = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    rng, bias = np.random.default_rng(5), 0.0
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for i in rng.permutation(len(taught)):
            bucket, share, label = taught[i]
            error = float(_sigmoid(share @ weights[bucket] + bias)) - label
            weights[bucket] -= (30 * rate * error) * share
            bias -= 0.1 * rate * error
    margin = np.array([share @ weights[bucket] for bucket, share, _ in aside])
    return QualityModel(weights, *_calibrate(margin, np.array([label for _, _, label in aside])))


def _calibrate(margin: np.ndarray, label: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset that make sigmoid(slope * margin + offset) fit the labels best, by Newton's method."""
    x, theta = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ theta)
        slope = x.T @ (p - label) + ridge * theta
        theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope).clip(-2, 2)
    return float(theta[0]), float(theta[1])


def _assess(texts: list[bytes | None], model: QualityModel) -> pa.Array:
    words = split_words(texts, NOT_SPACE)
    ranges = RangeHashes(words.data)
    hashes = ranges(words.starts, words.ends)
    found = _counts(words, hashes, ranges)
    margin = np.zeros(len(texts))
    for bucket, begin, end in _features(words, hashes):
        margin += sum_ranges(model.weights[bucket], begin, end) / np.maximum(end - begin, 1)
    probability = _sigmoid(model.slope * margin + model.offset)
    failed = (found["n_words"] < LEAST_WORDS) | (
        100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
    found |= {"base_failed": failed, "kept": ~failed & (probability >= LEAST_PROBABILITY), "probability": probability}
    return pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in QUALITY], fields=list(QUALITY))


def quality_of(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """A struct of the text's counts, whether these fail it, the verdict, and the probability of good quality.

    Words are runs of anything but ASCII white space.  word_chars counts their
    characters, n_symbols the characters #*$%&|<>, n_dup_lines the lines with a
    word that equal an earlier line, and n_repeat_words the words in three-word
    windows that the text holds at least twice.  A null text has no words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return text_function(QUALITY, lambda: lambda texts: _assess(texts, shared.value), ASSESSED_BYTES)(text)


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the fields of `quality_of` for every document; other columns are neither read nor returned."""
    return docs.select("doc_id", quality_of(docs["text"], model, docs).alias("found")).select("doc_id", "found.*")


def drop_poor_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that the rules and the classifier keep."""
    return docs.where(quality_of(docs["text"], model, docs)["kept"])
