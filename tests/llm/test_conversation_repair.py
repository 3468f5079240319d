"""Conversation repair against all edits tried one by one.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from hydrotel.llm import conversation_repair as repair

NAMES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"


def faults_of(rows):
    """First fault of each (turn, role, text) in order."""
    seen, out = set(), []
    for _, role, text in rows:
        words = text.strip(SPACE)
        out.append("blank" if not words else "duplicate" if (role, text) in seen
                   else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def best_edits(rows, faults):
    """Every way to edit the rows, with at most two turns inserted at a place: (cost, audit, repaired)."""
    gaps = [[]] + [[("I", 5, f"{NAMES[r]}:", r)] for r in "ua"] + [[("I", 5, f"{NAMES[r]}:", r) for r in pair] for pair in ("ua", "au")]
    options = []
    for (_, role, text), fault in zip(rows, faults):
        choices = [("D", 2, None, "")]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            choices += [("K", extra, f"{role}:{text}", role[:1] or "-")]
            choices += [("R", 1 + extra, f"{NAMES[r]}:{text}", r) for r in "ua"]
        options += [gaps, [[c] for c in choices]]
    best = None
    for way in product(*options, gaps):
        steps = [step for part in way for step in part]
        if re.fullmatch("(s?(ua)+)?", "".join(s[3] for s in steps)):
            found = (sum(s[1] for s in steps), "".join(s[0] for s in steps), "\n".join(s[2] for s in steps if s[2] is not None))
            best = min(best or found, found)
    return best


def states_walk(codes, state=0):
    return "".join(repair.cheapest_edits(codes + repair.END, state))


def whole_search(codes):
    """Least cost and edits by one forward pass that keeps whole edit strings."""
    best = {0: (0, "")}
    for code in codes + repair.END:
        step = {}
        for (a, b), (cost, edits) in repair._moves(code).items():
            if a in best:
                found = (best[a][0] + cost, best[a][1] + edits)
                step[b] = min(step.get(b, found), found)
        best = step
    return best[0][1]


def test_halves_meet_at_the_least_edits():
    draw = random.Random(5)
    for size in (0, 1, 2, 3, 7, 20, 61):
        for _ in range(60):
            codes = "".join(draw.choice("sua" * 4 + "xSUA123") for _ in range(size))
            assert states_walk(codes) == whole_search(codes), codes


def test_blocks_give_the_same_edits():
    draw = random.Random(6)
    for _ in range(200):
        codes = "".join(draw.choice("sua" * 4 + "xSUA123") for _ in range(30)) + repair.END
        cuts = [0, *sorted(draw.sample(range(1, 30), 3)), 31]
        blocks = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        states = repair.border_states([repair._block_matrix(b) for b in blocks])
        parts = [e for b, s, t in zip(blocks, states, states[1:]) for e in repair.cheapest_edits(b, s, t)]
        assert "".join(parts) == whole_search(codes[:-1])


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Yes.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "user", "More?"), (4, "assistant", "cut off here")],
    3: [(None, "tool", "x."), (None, "", "y."), (2, "assistant", "Fine.")],
    4: [(1, "user", " \t"), (2, "assistant", "")],
    5: [(1, "assistant", "A."), (2, "user", "B."), (7, "assistant", "C."), (8, "user", "A.")],
    6: [(1, "system", "Hm."), (2, "system", "Hm."), (3, "user", "long. " * 5000)],
    None: [(1, "user", "No id.\n"), (2, "assistant", "No. ")],
}


@pytest.mark.parametrize("block_rows", [repair.BLOCK_ROWS, 2])
def test_repaired_conversations(spark, monkeypatch, block_rows):
    monkeypatch.setattr(repair, "BLOCK_ROWS", block_rows)
    rows = [(conv, turn, role or None, text or None, 1, "x") for conv, turns in CHATS.items() for turn, role, text in turns]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, at int, same string").repartition(3)
    marked = repair.marked_rows(chats)
    counts = {r.conv_id: r for r in repair.count_faults(marked).collect()}
    found = {r.conv_id: r for r in repair.repair_digests(repair.repair_edits(chats, marked)).collect()}
    assert counts.keys() == found.keys() == CHATS.keys()
    for conv, turns in CHATS.items():
        # The two rows without a turn stand in either order.
        orders = [turns] + ([[turns[1], turns[0], *turns[2:]]] if turns[0][0] is None else [])
        wants = []
        for order in orders:
            faults = faults_of(order)
            cost, audit, text = best_edits(order, faults)
            numbers = [t for t, _, _ in order if t is not None]
            pairs = [a[1][:1] + b[1][:1] for a, b in zip(order, order[1:])]
            wants.append((max(numbers) - min(numbers) + 1 - len(set(numbers)), *map(faults.count, ("blank", "duplicate", "truncated")),
                          sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest()))
        assert (*counts[conv][1:], *found[conv][1:]) in wants, conv


def test_no_conversations(spark):
    chats = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    marked = repair.marked_rows(chats)
    assert repair.count_faults(marked).count() == 0
    assert repair.repair_digests(repair.repair_edits(chats, marked)).count() == 0
