"""Near duplicates and repeated passages against brute force; the whole pipeline on the smallest tables."""

import glob
import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hydrotel.llm import components, near_duplicates, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def shingles(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_classes(rows):
    """Size and smallest reachable id of every row, by comparing all pairs."""
    sets, parent = [shingles(text) for _, text in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[root(i)].append(doc_id)
    return sorted((str(doc_id), len(sets[i]), str(min((d for d in groups[root(i)] if d is not None), default=None)))
                  for i, (doc_id, _) in enumerate(rows))


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: chains of copies that drift apart, exact copies, short texts and a line that many share."""
    rng, rows = random.Random(3), []
    for length in (3, 5, 8, 40, 60, 200):
        for _ in range(3):
            words = [f"w{rng.randrange(2000)}" for _ in range(length)]
            for _ in range(9):
                rows.append(" ".join(words) + ("\nthis line is in very many of the documents here" if rng.random() < 0.4 else ""))
                for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                    words[rng.randrange(len(words))] = f"v{rng.randrange(2000)}"
    rng.shuffle(rows)
    return [(i if i % 17 else None, text) for i, text in enumerate(rows)]


def classes(frame):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates.near_duplicate_classes(frame).collect())


def test_copies_that_barely_differ_too_much(spark, monkeypatch):
    """Made-up copies of one text on both sides of the limit: all links are found, and few pairs need a comparison."""
    rng, rows, compared = random.Random(4), [], []
    text = [f"w{i}" for i in range(150)]
    for i in range(240):
        words = list(rows[rng.randrange(len(rows))].split() if i % 6 == 5 else text)
        for _ in range(1 if i % 6 == 5 else rng.choice([2, 4, 5, 6])):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[f"v{rng.randrange(10 ** 6)}"], [f"v{rng.randrange(10 ** 6)}"], [], [words[at], f"v{rng.randrange(10 ** 6)}"]])
        rows.append(" ".join(words))
    plain = near_duplicates._of_similar_sets
    monkeypatch.setattr(near_duplicates, "_of_similar_sets", lambda pairs, sets: compared.append(pairs.count()) or plain(pairs, sets))
    rows = list(enumerate(rows))
    want = plain_classes(rows)
    assert len({c for _, _, c in want}) > 20
    assert classes(spark.createDataFrame(rows, "doc_id bigint, text string")) == want
    assert sum(compared) < 10 * len(rows)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_compact_windows_cover_every_subsequence():
    rng = np.random.default_rng(1)
    values = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    values[[50, 51, 140, 299]] = 0
    windows = list(zip(*repeated_passages.compact_windows(values, 7)))
    for start in range(300):
        for end in range(start + 7, 301):
            if values[start:end].all():
                centre = start + int(values[start:end].argmin())
                assert sum(c == centre and first <= start and end - 1 <= last for c, first, last in windows) == 1
    assert all(last - first >= 6 for _, first, last in windows)


def plain_passages(own, other):
    """Passages of one text in another, window by window."""
    least, known, found = repeated_passages.LEAST, set(other), []
    for start in range(len(own) - least + 1):
        if sum(shingle in known for shingle in own[start:start + least]) >= repeated_passages.MATCHING:
            if found and start - found[-1][1] <= least:
                found[-1][1] = start
            else:
                found.append([start, start])
    return [{"start": a, "end": b + repeated_passages.PASSAGE_WORDS} for a, b in found]


def test_many_pairs_are_compared_at_once(monkeypatch):
    """Small tables make values collide; passages stay those of one pair at a time."""
    rng, pairs = random.Random(8), []
    for _ in range(150):
        own = [rng.randrange(1 << 32) for _ in range(rng.choice([0, 30, 45, 46, 47, 200, 400]))]
        cut = sorted(rng.randrange(len(own) + 1) for _ in range(4))
        other = own[cut[0]:cut[1]] + [rng.randrange(1 << 32) for _ in range(rng.choice([0, 3, 60]))] + own[cut[2]:cut[3]]
        pairs.append((own, other))
    packed = [pa.array([np.array(side, np.uint32).tobytes() for side in sides], pa.binary()) for sides in zip(*pairs)]
    want = [{"own": plain_passages(a, b), "theirs": plain_passages(b, a)} for a, b in pairs]
    assert sum(bool(w["own"]) for w in want) > 20
    for compared, bits in ((1 << 16, 18), (1000, 6), (1, 3)):
        monkeypatch.setattr(repeated_passages, "COMPARED", compared)
        monkeypatch.setattr(repeated_passages, "SLOT_BITS", bits)
        assert repeated_passages.shared_passages(*packed).to_pylist() == want
        assert repeated_passages.shared_passages(packed[0][20:90], packed[1][20:90]).to_pylist() == want[20:90]
    assert repeated_passages.shared_passages(packed[0][:0], packed[1][:0]).to_pylist() == []


def found_in(spark, rows):
    """Pairs of documents, and the words of each that are in a passage."""
    pairs, covered = set(), defaultdict(set)
    for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        pairs.add(frozenset([r.doc_id, r.other_id]))
        covered[r.doc_id].update(*(range(*p) for p in r.passages))
    return pairs, covered


def test_passages_with_a_changed_word(spark):
    """Made-up texts of random words; each pair shares a passage in which one word differs."""
    rng, rows = random.Random(5), []
    some = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for case in range(300):
        passage = some(rng.choice([50, 51, 60]))
        at = rng.randrange(1, len(passage) - 1) if case % 2 else len(passage) // 2
        changed = passage[:at] + [some(1), some(1) + passage[at:at + 1], []][case % 3] + passage[at + 1:]
        for number, part in enumerate((passage, changed)):
            rows.append((2 * case + number, " ".join(some(rng.randrange(80)) + part + some(rng.randrange(80)))))
    texts, want = dict(rows), set()
    for case in range(300):
        a, b = (np.array([hash(tuple(w[i:i + 5])) for i in range(len(w) - 4)]) for w in (texts[2 * case].split(), texts[2 * case + 1].split()))
        if any(np.convolve(np.isin(x, y), np.ones(46, int), "valid").max(initial=0) >= 41 for x, y in ((a, b), (b, a)) if len(x) >= 46):
            want.add(frozenset([2 * case, 2 * case + 1]))
    assert len(want) > 250
    assert found_in(spark, rows)[0] == want


def test_passages_beside_documents_with_a_part(spark):
    """Made-up texts: documents with smaller ids hold only the first or last words of what two others share."""
    rng, rows, pairs = random.Random(6), [], []
    some = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for case in range(60):
        passage, first = some(51 + case % 10), 10 * case
        parts = [passage[:43], passage[-43:], passage[4:-4], passage[:30], passage[-30:]][:case % 6] + [passage, passage]
        rows += [(first + i, " ".join(some(20) + part + some(20))) for i, part in enumerate(parts)]
        pairs.append((first + len(parts) - 2, first + len(parts) - 1))
    found, covered = found_in(spark, rows)
    texts = dict(rows)
    for a, b in pairs:
        assert any(a in pair for pair in found) and any(b in pair for pair in found)
        # The larger parts can themselves be long enough to count as a repeated passage.
        assert frozenset([a, b]) in found or all(any(d in pair for pair in found) for d in (a, b)), texts[a]
    assert len(found) >= len(pairs)
