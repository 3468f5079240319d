"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, and a linear
softmax turns the average into one probability per language.  Embeddings and
softmax are trained together by stochastic gradient descent in NumPy on a
bounded sample of labelled texts.  Part of the sample is kept aside to calibrate
the probabilities (one temperature) and the probability below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .words import SHARES, gram_hashes, join_texts, sum_ranges, text_function

GRAMS = (3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
UNDETERMINED = "und"

LANGUAGE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
_ASCII_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))


@dataclass
class LanguageModel:
    """`logits` holds what one n-gram of each bucket adds to every language's score."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(-1, keepdims=True))
    return z / z.sum(-1, keepdims=True)


def _buckets(data: np.ndarray, n: int) -> np.ndarray:
    return gram_hashes(data, n) & np.uint32(BUCKETS - 1)


def _gram_shares(text: bytes | None) -> dict:
    data, _, _ = join_texts([text], lower=True)
    bucket, count = np.unique(np.concatenate([_buckets(data, n) for n in GRAMS]), return_counts=True)
    share = count / max(count.sum(), 1)
    return {"bucket": bucket.astype(np.int32).tobytes(), "share": share.astype(np.float32).tobytes()}


def train_language_model(labelled: DataFrame, sample_rows: int = 3000, epochs: int = 6) -> LanguageModel:
    """Learns from `text` and `lang` of at most `sample_rows` different texts, those with the lowest hash.

    Copies of a text in the same language count once, so that they leave room for others.
    Rows whose text or language is null teach nothing.  Only n-gram shares of the
    sampled texts reach the driver, at most BUCKETS numbers a text.  Without any
    usable row the model knows no language and calls every text undetermined.
    """
    gram_shares = text_function(SHARES, lambda: lambda texts: pa.array([_gram_shares(t) for t in texts], SHARES))
    usable = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("at"))
    sampled = usable.select("at", "lang").distinct().orderBy("at", "lang").limit(sample_rows)
    rows = (usable.join(F.broadcast(sampled), ["at", "lang"]).dropDuplicates(["at", "lang"])
            .select("at", "lang", gram_shares(F.col("text")).alias("grams")).collect())
    rows = sorted(rows, key=lambda r: (r["at"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    examples = [(np.frombuffer(r["grams"]["bucket"], np.int32), np.frombuffer(r["grams"]["share"], np.float32),
                 languages.index(r["lang"])) for r in rows]
    aside, taught = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    rng = np.random.default_rng(11)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(taught)):
            bucket, share, lang = taught[i]
            mean = share @ embedding[bucket]
            error = _softmax(mean @ weights + bias)
            error[lang] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embedding[bucket] -= (20 * rate) * share[:, None] * back
    logits = (embedding @ weights).astype(np.float32)
    z = np.array([share @ logits[bucket] + bias for bucket, share, _ in aside]).reshape(len(aside), len(languages))
    truth = np.array([lang for _, _, lang in aside], np.int64)
    temperature, threshold = _calibrate(z, truth)
    return LanguageModel(languages, logits, bias, temperature, threshold)


def _calibrate(z: np.ndarray, truth: np.ndarray, most_errors: float = 0.01) -> tuple[float, float]:
    """The temperature with the lowest log loss, and the lowest score from which on at most `most_errors` are wrong."""
    if not len(z):
        return 1.0, 0.0
    at = np.arange(len(z))
    temperature = min(np.geomspace(0.05, 20, 49), key=lambda t: -np.log(_softmax(z / t)[at, truth] + 1e-9).mean())
    p = _softmax(z / temperature)
    order = np.argsort(-p.max(1), kind="stable")
    wrong = np.cumsum(p.argmax(1)[order] != truth[order]) / (at + 1)
    good = np.flatnonzero(wrong <= most_errors)
    return float(temperature), float(p.max(1)[order][good[-1]]) if len(good) else 1.0


def _predict(texts: list[bytes | None], model: LanguageModel) -> pa.Array:
    data, begin, end = join_texts(texts, lower=True)
    total, count = np.zeros((len(texts), len(model.languages)), np.float64), np.zeros(len(texts))
    for n in GRAMS:
        bucket, last = _buckets(data, n), end + 2 - n
        for k in range(len(model.languages)):
            total[:, k] += sum_ranges(model.logits[:, k][bucket], begin - 1, last)
        count += np.maximum(last - begin + 1, 0)
    letters = sum_ranges(_ASCII_LETTER[data].astype(np.int64), begin, end) > 0
    for i in np.flatnonzero(~letters):
        letters[i] = any(c.isalpha() for c in (texts[i] or b"").decode("utf-8", "replace"))
    if not model.languages:
        letters[:] = False
        p = np.zeros((len(texts), 1))
    else:
        p = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
    score = np.where(letters, p.max(1), 0.0)
    names = np.array([*model.languages, UNDETERMINED], object)[np.where(letters, p.argmax(1), len(model.languages))]
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score), pa.array(letters & (score >= model.threshold))], fields=list(LANGUAGE))


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct of the likeliest language, its probability, and whether the model accepts it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return text_function(LANGUAGE, lambda: lambda texts: _predict(texts, shared.value))(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every document, from its whole text.

    A text that is null or has no letter is undetermined (`und`, score 0).  Equal
    texts get equal results; other columns are neither read nor returned.
    """
    return docs.select("doc_id", language_of(docs["text"], model, docs).alias("found")).select("doc_id", "found.*")
