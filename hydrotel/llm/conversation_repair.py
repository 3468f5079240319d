"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user
turn and an assistant turn.  Each row is kept, given another role or deleted, and
missing turns are inserted without text.  Blank and repeated rows must go.

The edits are found by Hirschberg's method.  What matters of the turns written so
far is one of four states, so the costs of reaching each state from the start and of
ending well from each state meet in the middle of a conversation.  The best state
there splits the work in two, and each half is split again, so that only the cost
vectors are held, never a table over all rows.  Where costs tie, the smallest edit
string in ASCII order wins.  Conversations of any length are cut into blocks of rows;
the states at the borders of blocks are found from one small matrix for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType

from hydrotel.session import new_run_dir

#: What each edit costs; a truncated row that stays adds its own cost.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The state after each written turn, by the initial of its role.  State 0: nothing is written yet.
STATE_OF = {"s": 1, "u": 2, "a": 3}
FOLLOWS = {0: "su", 1: "u", 2: "a", 3: "u"}
COMPLETE = (0, 3)
NEVER = 1 << 60

#: One character for each row: the initial of its role, in upper case if the row must go, as 1 to 4 if truncated.
ROLES = "suax"
END = "."
BLOCK_ROWS = 4096

BLANK = r"^[\x20\x09-\x0D]*$"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"


@cache
def _moves(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """For a row, the cheapest edits that lead from one state to another: (cost, edits).

    Edits are insertions followed by what happens to the row, so no row's edits begin another's.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (NEVER, "")), (cost, edits))

    cut = code.isdigit()
    role = ROLES[int(code) - 1] if cut else code
    for start, inserted in product(range(4), range(3)):
        state, cost, edits = start, inserted * INSERT, "I" * inserted
        for _ in range(inserted):
            state = STATE_OF[FOLLOWS[state][-1]]
        if code == END:
            if state in COMPLETE:
                offer(start, 0, cost, edits)
            continue
        offer(start, state, cost + DELETE, edits + "D")
        if not code.isupper():
            stays = cost + TRUNCATED * cut
            if role in FOLLOWS[state]:
                offer(start, STATE_OF[role], stays + KEEP, edits + "K")
            offer(start, STATE_OF[FOLLOWS[state][-1]], stays + REROLE, edits + "R")
    return best


def _forward(codes: str, start: int) -> tuple[list[int], list[int]]:
    """Costs of reaching each state over `codes`, and the order of the smallest edit strings that do so."""
    costs, order = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        reached = [(NEVER, 4, "")] * 4
        for (a, b), (cost, edits) in _moves(code).items():
            if costs[a] < NEVER:
                reached[b] = min(reached[b], (costs[a] + cost, order[a], edits))
        costs = [r[0] for r in reached]
        ranked = sorted({r[1:] for r in reached})
        order = [ranked.index(r[1:]) for r in reached]
    return costs, order


def _backward(codes: str, end: int) -> list[int]:
    """Costs of reaching `end` over `codes` from each state."""
    costs = [NEVER] * 4
    costs[end] = 0
    for code in reversed(codes):
        before = [NEVER] * 4
        for (a, b), (cost, _) in _moves(code).items():
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


def cheapest_edits(codes: str, start: int = 0, end: int = 0) -> list[str]:
    """The edits of each row that lead from state `start` to `end`: least cost, then least in ASCII order."""
    if len(codes) < 2:
        return [_moves(code)[start, end][1] for code in codes]
    middle = len(codes) // 2
    costs, order = _forward(codes[:middle], start)
    rest = _backward(codes[middle:], end)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    return cheapest_edits(codes[:middle], start, crossing) + cheapest_edits(codes[middle:], crossing, end)


def _block_matrix(codes: str) -> list[int]:
    """For each pair of states, the cost over a block and the order of its edit string."""
    return [value for start in range(4) for pair in zip(*_forward(codes, start)) for value in pair]


def border_states(matrices: list[list[int]]) -> list[int]:
    """The states before, between and after the blocks of one conversation."""
    rest = [[0, NEVER, NEVER, NEVER]]
    for matrix in reversed(matrices):
        rest.append([min(matrix[8 * a + 2 * b] + rest[-1][b] for b in range(4)) for a in range(4)])
    states = [0]
    for matrix, after in zip(matrices, rest[-2::-1]):
        row = matrix[8 * states[-1]:]
        states.append(min(range(4), key=lambda b: (row[2 * b] + after[b], row[2 * b + 1])))
    return states


def _roles_after(codes: str, edits: list[str], state: int) -> Iterator[dict]:
    """Every single edit with its row and the initial of the role that it leaves there."""
    for row, (code, letters) in enumerate(zip(codes, edits)):
        for letter in letters:
            role = None
            if letter != "D":
                role = (ROLES[int(code) - 1] if code.isdigit() else code) if letter == "K" else FOLLOWS[state][-1]
                state = STATE_OF[role]
            yield {"row": row, "edit": letter, "role": role}


@F.arrow_udf(ArrayType(LongType()))
def _matrices(codes: pa.Array) -> pa.Array:
    return pa.array([_block_matrix(block) for block in codes.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(IntegerType()))
def _borders(matrices: pa.Array) -> pa.Array:
    return pa.array([border_states(blocks) for blocks in matrices.to_pylist()], pa.list_(pa.int32()))


_EDITS = pa.list_(pa.struct([("row", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))


@F.arrow_udf(from_arrow_type(_EDITS))
def _edits(codes: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    blocks = zip(codes.to_pylist(), start.to_pylist(), end.to_pylist())
    return pa.array([list(_roles_after(block, cheapest_edits(block, a, b), a)) for block, a, b in blocks], _EDITS)


def _with_text_key(conversations: DataFrame) -> DataFrame:
    """The columns used, without null roles and texts, and a 128-bit key of conversation, role and text."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("same", F.struct(F.xxhash64("conv_id", "role", "text").alias("a"),
                                            F.xxhash64(F.lit(1), "conv_id", "role", "text").alias("b")))


def marked_rows(conversations: DataFrame) -> DataFrame:
    """The different rows of all conversations in order, without their texts: what the repair needs to know of them.

    `conversations` has conv_id, turn, role and text.  Rows are ordered by turn, nulls
    first, and rows of one turn by a hash of role and text.  Equal rows are one row
    with its number of `copies`.  `fault` is the first that applies: blank (no
    character but white space), duplicate (same role and text as an earlier row),
    truncated (the last such character is none of .!?), or null.  A null role or text
    counts as empty; rows without a conv_id are one conversation.  `at` grows with the
    order, also across tasks, so that no task holds a whole conversation.
    """
    initial = F.substring("role", 1, 1)
    rows = _with_text_key(conversations).select(
        F.struct("conv_id").alias("conv"), F.struct("turn").alias("turn"), "same",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(F.col("text").rlike(BLANK), "blank").when(F.col("text").rlike(CUT_OFF), "truncated").alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    repeated = rows.groupBy("same").agg(F.min("turn").alias("first"), F.count("*").alias("turns")).where("turns > 1")
    fault = F.when((F.col("turn") > F.col("first")) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    code = (F.when(fault.isin("blank", "duplicate"), F.upper("initial"))
            .when(fault == "truncated", F.translate("initial", ROLES, "1234")).otherwise(F.col("initial")))
    ordered = (rows.join(repeated, "same", "left")
               .select("conv", "turn", "same", "initial", "copies", fault.alias("fault"), code.alias("code"))
               .repartitionByRange("conv", "turn", "same").sortWithinPartitions("conv", "turn", "same")
               .withColumn("at", F.monotonically_increasing_id()))
    path = new_run_dir(conversations.sparkSession, "conversation_repair")
    ordered.write.parquet(path)
    return conversations.sparkSession.read.parquet(path)


def count_faults(marked: DataFrame) -> DataFrame:
    """Per conv_id: missing turn numbers (gaps), blank, duplicate and truncated rows, and illegal neighbours.

    Neighbours are legal if their roles are system and user, user and assistant, or
    assistant and user.  `marked` comes from `marked_rows`.
    """
    n = lambda what: F.coalesce(F.sum(what), F.lit(0)).cast("bigint")
    fault, copies, turn = F.col("fault"), F.col("copies"), F.col("turn.turn")
    kept_apart = F.when(fault.isNull() | (fault == "truncated"), copies - 1).when(fault == "duplicate", copies)
    turns = marked.groupBy("conv", "turn").agg(
        n(F.when(fault == "blank", copies)).alias("blank"), n(kept_apart).alias("duplicate"),
        n((fault == "truncated").cast("int")).alias("truncated"), n(copies).alias("rows"))
    counts = turns.groupBy("conv").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count(turn), F.lit(0)).cast("bigint").alias("gaps"),
        *[n(F.col(c)).alias(c) for c in ("blank", "duplicate", "truncated", "rows")])
    # A row's initial stands twice if it has copies, since two neighbours of one role are never legal.
    initials = F.transform(F.array_sort(F.collect_list(F.struct("at", "initial", "copies"))),
                           lambda r: F.repeat(r["initial"], F.least(r["copies"], F.lit(2)).cast("int")))
    blocks = marked.groupBy("conv", _block().alias("block")).agg(F.array_join(initials, "").alias("initials"))
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(Window.partitionBy("conv").orderBy("block"))
    legal = (blocks.select("conv", F.regexp_count(F.concat(before, "initials"), F.lit("(?=su|ua|au)")).alias("pairs"))
             .groupBy("conv").agg(F.sum("pairs").alias("legal")))
    return counts.join(legal, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("rows") - 1 - F.col("legal")).alias("illegal"))


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK_ROWS)


def repair_edits(conversations: DataFrame, marked: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order, with the turns that they leave.

    Returns conv_id, at, step, edit (Keep, Rerole, Delete or Insert by its initial),
    times, cost, role and text.  Order them by `at` and `step`.  Deleted rows have no
    role and text, and equal ones after the first share an edit, which counts `times`.
    `marked` comes from `marked_rows(conversations)`.
    """
    rows = F.array_sort(F.collect_list(F.struct("at", "code", "copies", "same")))
    blocks = (marked.groupBy("conv", _block().alias("block")).agg(rows.alias("rows"))
              .withColumn("codes", F.array_join("rows.code", "")))
    # Only conversations over several blocks need the states at their borders.
    several = (marked.groupBy("conv").agg(F.min(_block()).alias("first"), F.max(_block()).alias("last"))
               .where("first < last").select("conv", "last"))
    ended = lambda is_last: F.concat("codes", F.when(is_last, END).otherwise(""))
    matrices = (blocks.select("conv", "block", "codes").join(several, "conv")
                .select("conv", "block", _matrices(ended(F.col("block") == F.col("last"))).alias("matrix"))
                .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "matrix"))).alias("blocks"))
                .select("conv", "blocks.block", _borders(F.col("blocks.matrix")).alias("states")))
    borders = (matrices.select("conv", "states", F.posexplode("block").alias("n", "block"))
               .select("conv", "block", F.get("states", F.col("n")).alias("start"), F.get("states", F.col("n") + 1).alias("end"),
                       (F.col("n") == F.size("states") - 2).alias("is_last")))
    start, end, is_last = F.coalesce("start", F.lit(0)), F.coalesce("end", F.lit(0)), F.coalesce("is_last", F.lit(True))
    single = (blocks.join(borders, ["conv", "block"], "left")
              .select("conv", "rows", F.posexplode(_edits(ended(is_last), start, end)).alias("step", "found"))
              .select("conv", "step", "found.edit", "found.role", F.get("rows", F.col("found.row")).alias("row"),
                      F.element_at("rows", -1)["at"].alias("last_at")))
    cost = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
            .otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(KEEP)
                       + F.when(F.col("row.code").rlike("[1-4]"), TRUNCATED).otherwise(0)))
    single = single.select("conv", F.coalesce("row.at", F.col("last_at") + 1).alias("at"), "step", "edit", F.lit(1).cast("bigint").alias("times"),
                           cost.cast("bigint").alias("cost"), F.col("role").alias("new"),
                           F.when(F.col("edit").isin("K", "R"), F.col("row.same")).alias("same"))
    copies = marked.where("copies > 1").select(
        "conv", "at", F.lit(2**31 - 1).alias("step"), F.lit("D").alias("edit"), (F.col("copies") - 1).alias("times"),
        ((F.col("copies") - 1) * DELETE).alias("cost"), F.lit(None).cast("string").alias("new"), F.lit(None).cast(marked.schema["same"].dataType).alias("same"))
    texts = _with_text_key(conversations).dropDuplicates(["same"]).select("same", "role", "text")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant")
    return (single.unionByName(copies).join(texts, "same", "left")
            .select("conv.conv_id", "at", "step", "edit", "times", "cost", role.alias("role"),
                    F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))


def repair_digests(edits: DataFrame) -> DataFrame:
    """Per conv_id: the cost of its edits, their initials (audit) and a SHA-256 of the repaired conversation.

    Hashed are the lines `role:text`, joined by newlines.  A conversation's edits pass
    through one task in order, so that its texts are never held together.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "cost", "audit", "repaired_sha256"]
        current, cost, audit, text, lines, kind = (), 0, [], sha256(), 0, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv, edit, times, price, role, words in zip(*(batch.column(c).to_pylist() for c in columns)):
                if (conv,) != current:
                    if current:
                        done.append((current[0], cost, "".join(audit), text.hexdigest()))
                    current, cost, audit, text, lines = (conv,), 0, [], sha256(), 0
                audit.append(edit * times)
                cost += price
                if edit != "D":
                    text.update(f"{chr(10) * (lines > 0)}{role}:{words}".encode())
                    lines += 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (kind, pa.int64(), pa.string(), pa.string()))], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([cost]), pa.array(["".join(audit)]), pa.array([text.hexdigest()])], names)

    columns = ["conv_id", "edit", "times", "cost", "role", "text"]
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select(*columns)
            .mapInArrow(digest, f"conv_id {kind}, cost bigint, audit string, repaired_sha256 string"))
