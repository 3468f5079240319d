"""Hashes of five-word shingles, for the operators that look for copied text."""

from __future__ import annotations

import numpy as np

from .words import NOT_SPACE, Words, RangeHashes, mix, split_words

SHINGLE_WORDS = 5
_FACTORS = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(SHINGLE_WORDS)]


def shingle_hashes(texts: list[bytes | None]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, the hash of the shingle from every word on, and each text's range of shingles.

    A-Z count as lower case.  A text of one to four words has one shingle, all of it.
    """
    words = split_words(texts, NOT_SPACE, lower=True)
    hashes = RangeHashes(words.data)(words.starts, words.ends)
    begin, count = words.first[:-1], np.diff(words.first)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(_FACTORS):
        total += padded[k:k + len(hashes)] * factor
    for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        own = hashes[begin[i]:begin[i] + count[i]]
        total[begin[i]] = (own * np.array(_FACTORS[:len(own)])).sum(dtype=np.uint64) + np.uint64(len(own))
    size = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    return words, mix(total), begin, begin + size
