"""Exact near-duplicate join on word shingles, with prefix filters under several token orders.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Put all shingles in any one order: two such sets then
share enough of their first fifth.  This holds under every order, so candidates
must pass it under one order, by a join on the shingles, and under a second one,
before whole sets are compared.  Both orders put shingles that many documents have
last, which keeps boilerplate from making candidates.

Equal sets are one node.  Linked nodes are first joined to a common neighbour of
their group; after that only pairs between different components are compared.  A
group of n near copies therefore costs about n comparisons, and no link between
different components is missed.

Where many nodes of several components share a shingle, they are mostly copies of one
text that differ by a little too much.  These are described by their differences from
one of them, the hub.  If a node does not link with the hub, all that it links with
has about half of its own differences in common with it.  What few copies changed
comes first in the order of differences, so only few of these nodes meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BooleanType

from hydrotel.session import ensure_checkpoint_dir, shuffles_freed, small_batches

from .components import connected_components
from .shingles import shingle_hashes
from .words import mix, sum_ranges, text_function

#: Documents link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 80
#: Texts are hashed in slices of about this many bytes; the arrays for it take some 50 times as much in every worker.
SET_BYTES = 1 << 19
#: Common shingles are remembered by so many bits of their hash, and at most so many of these values.
COMMON_BITS, MOST_COMMON = 24, 1 << 20
#: A shingle is common if slices of the corpus hold it again at least so many times, or if so many prefixes hold it.
COMMON_REPEATS, COMMON_PREFIXES = 2, 8
#: Common shingles have rank 1, those found so many times rank 2 or 3.
RANKS = [32, 128]

#: Nodes are linked to hubs until a turn adds no more than this share of links.
FEW_LINKS = 0.1
#: For a quick bound each prefix is cut into so many parts.
STEPS = 8
#: Nodes of several components that share a shingle are compared with each other if there are at most so many, else by a hub.
FEW_NODES = 8
#: A lookup of at most so many rows is sent to every task; a larger one is joined by a shuffle.
MOST_BROADCAST_ROWS = 500_000

_HASHES = pa.list_(pa.int64())
_SETS = pa.struct([("node", pa.int64()), ("n", pa.int32()), ("prefix", pa.list_(pa.int64())), ("steps", pa.list_(pa.int32())),
                   ("other", pa.list_(pa.int32()))])
_SECOND_ORDER = np.uint64(0xC2B2AE3D27D4EB4F)
_NONE = np.zeros(0, np.uint64)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, hashes, begin, end = shingle_hashes(texts)
    return [_distinct(hashes[a:b]) for a, b in zip(begin.tolist(), end.tolist())]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - COMMON_BITS)


def _lists(parts: list[np.ndarray], kind: str) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *(part.view(kind) for part in parts)])))


def _repeated(texts: list[bytes | None]) -> pa.Array:
    """The shingles that these texts hold more than once, all with the first text."""
    _, hashes, begin, end = shingle_hashes(texts)
    inside = np.zeros(len(hashes) + 1, np.int8)
    np.add.at(inside, begin, 1)
    np.add.at(inside, end, -1)
    every = np.sort(hashes[np.cumsum(inside[:-1]) > 0])
    return _lists([every[1:][every[1:] == every[:-1]]] + [_NONE] * (len(texts) - 1), "i8")


def _prefix(ranks: np.ndarray) -> np.ndarray:
    """The places in a sorted set of as many first shingles as must hold a shared one, lower ranks first."""
    size = len(ranks) - -(-PERCENT * len(ranks) // 100) + 1 if len(ranks) else 0
    return np.argsort(ranks, kind="stable")[:size]


def _common_ranks(docs: DataFrame) -> np.ndarray:
    """Ranks the slots of common shingles.  Their number is bounded, and they only decide an order.

    The most frequent ones repeat within slices of the corpus.  With these last, the
    documents' prefixes are counted, which finds the others where they matter.
    """
    ranks = np.zeros(1 << COMMON_BITS, np.uint8)

    def rank(find, least: int) -> None:
        rows = (docs.select(F.explode(text_function(_HASHES, lambda: find, SET_BYTES)(F.col("text"))).alias("shingle"))
                .groupBy("shingle").count().where(F.col("count") >= least)
                .orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toPandas())
        found = 1 + np.searchsorted(RANKS, rows["count"].to_numpy(np.int64), "right").astype(np.uint8)
        np.maximum.at(ranks, _slot(rows["shingle"].to_numpy(np.int64).view(np.uint64)), found)

    rank(_repeated, COMMON_REPEATS)
    known = docs.sparkSession.sparkContext.broadcast(ranks.copy())
    rank(lambda texts: _lists([own[_prefix(known.value[_slot(own)])] for own in shingle_sets(texts)], "i8"), COMMON_PREFIXES)
    return ranks


def _step_sizes(size: int) -> np.ndarray:
    return (size * np.arange(1, STEPS + 1) + STEPS - 1) // STEPS


def _sets(texts: list[bytes | None], common: np.ndarray) -> pa.Array:
    """A hash of each text's set, its size, and its first shingles under either order, as many as must hold a shared one.

    `steps` are the ends of the first prefix's STEPS parts, as places in the order.
    """
    sets = shingle_sets(texts)
    sizes = np.array([len(own) for own in sets])
    every, ends = np.concatenate([_NONE, *sets]), np.cumsum(sizes)
    ranks = common[_slot(every)]
    # Two bits of rank and 30 of the hash, as int32 numbers in the same order.
    placed = lambda hashes: (((hashes >> np.uint64(34)) | (ranks.astype(np.uint64) << np.uint64(30)))
                             .astype(np.uint32) ^ np.uint32(1 << 31)).view(np.int32)
    first, second = placed(every), placed(every * _SECOND_ORDER)
    nodes = mix(sum_ranges(mix(every), ends - sizes, ends).astype(np.uint64))
    firsts, steps, others = [], [], []
    for own, end, n in zip(sets, ends.tolist(), sizes.tolist()):
        order = _prefix(ranks[end - n:end])
        size = len(order)
        firsts.append(own[order])
        steps.append(first[end - n:end][order[_step_sizes(size) - 1]] if n else own)
        others.append(np.sort(np.partition(second[end - n:end], size - 1)[:size]) if n else own)
    return pa.StructArray.from_arrays([pa.array(nodes.view(np.int64)), pa.array(sizes, pa.int32()), _lists(firsts, "i8"),
                                       _lists(steps, "i4"), _lists(others, "i4")], fields=list(_SETS))


def _shares_enough(shared: Column, n: str, m: str) -> Column:
    """Whether sets of n and m shingles can still link when their prefixes share so many.

    Up to the smaller of the two prefixes' last shingles everything common is
    counted; beyond it, one of the sets has no more than its shingles outside the prefix.
    """
    rest = lambda size: F.expr(f"ceil({PERCENT} * {size} / 100) - 1")
    return (100 + PERCENT) * (shared + F.greatest(rest(n), rest(m))) >= PERCENT * (F.col(n) + F.col(m))


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    def linked(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.sort(np.concatenate([a, b]))
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= PERCENT * (len(both) - shared)

    return pa.array([linked(a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())


def looked_up(rows: DataFrame) -> DataFrame:
    """Marks checkpointed rows for a broadcast if there are few enough of them."""
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST_ROWS else rows


#: The same for the second order, where both prefixes are at hand: what either set has beyond the smaller
#: of their last shingles is counted.  These shingles are cut to 30 bits, so two may fall together.
_SECOND_FILTER = f"""
    {100 + PERCENT} * (2 + size(array_intersect(a_other, b_other)) + least(
        n - size(filter(a_other, x -> x <= least(a_other[size(a_other) - 1], b_other[size(b_other) - 1]))),
        m - size(filter(b_other, x -> x <= least(a_other[size(a_other) - 1], b_other[size(b_other) - 1]))))) >= {PERCENT} * (n + m)"""


def _differ(n: str, steps: str, other: str) -> str:
    """SQL for the least number of a set's shingles up to where the shorter of two prefixes ends."""
    size = f"({n} - cast(ceil({PERCENT} * {n} / 100) as int) + 1)"
    passed = f"size(filter({steps}, x -> x < least({steps}[{STEPS - 1}], {other}[{STEPS - 1}])))"
    return f"(({size} * {passed} + {STEPS - 1}) div {STEPS})"


#: Linked sets differ in at most (100 - PERCENT) / (100 + PERCENT) of both sizes together.  Up to the end of the shorter
#: prefix all that they share is counted, so the rest of what they have there is a difference.
_FIRST_FILTER = f"""{100 + PERCENT} * ({_differ("n", "a_steps", "b_steps")} + {_differ("m", "b_steps", "a_steps")} - 2 * shared)
    <= {100 - PERCENT} * (n + m)"""


def _linked(pairs: DataFrame, rows: DataFrame, steps: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, n, b, m, shared) that pass both orders and whose whole sets link."""
    part = lambda name: steps.select(F.col("node").alias(name), F.col("steps").alias(f"{name}_steps"))
    pairs = pairs.join(part("a"), "a").join(part("b"), "b").where(_FIRST_FILTER).select("a", "n", "b", "m").checkpoint()
    involved = looked_up(pairs.select("a").union(pairs.select("b")).toDF("node").distinct().checkpoint())
    nodes = (rows.join(involved, "node").groupBy("node")
             .agg(F.min(F.struct("doc_id", "hash")).alias("place"), F.first("other").alias("other")))
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("other").alias(f"{name}_other"), F.col("place").alias(f"{name}_place"))
    passed = (pairs.join(side("a"), "a").join(side("b"), "b").where(_SECOND_FILTER)
              .select("a", "b", "a_place", "b_place").checkpoint())
    sets = _whole_sets(passed.select("a", "a_place").union(passed.select("b", "b_place")).toDF("node", "place"), docs)
    return _of_similar_sets(passed, sets)


def _whole_sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """node and shingles, its whole set, for nodes with the place (doc_id, hash) of a text that has it."""
    wanted = looked_up(places.select("node", "place.doc_id", "place.hash").distinct().checkpoint())
    whole = text_function(pa.binary(), lambda: lambda texts: pa.array([own.tobytes() for own in shingle_sets(texts)], pa.binary()), SET_BYTES)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return (texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("hash")))
            .select("node", whole(F.col("text")).alias("shingles")).dropDuplicates(["node"]).checkpoint())


def _of_similar_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets link."""
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").where(_similar("a_set", "b_set")).select("a", "b").checkpoint()


def _to_hubs(shared: DataFrame, components: DataFrame | None = None, turn: int = 0) -> DataFrame:
    """For each node, the pair with the hub that shares most of its prefix.

    Without components, the hub of a shingle is its smallest node for each set size;
    near copies mostly have equal sizes.  With components it is one node of the
    component that has the shingle most often, another one each turn, and nodes of
    that component are done.
    """
    node = F.struct("node", "n")
    if components is None:
        placed, by = shared, ["shingle", "n"]
        hubs = shared.groupBy(by).agg(F.min(node).alias("hub"))
    else:
        placed, by = _placed(shared, components), ["shingle"]
        hubs = (placed.groupBy("shingle", "component").agg(F.count("*").alias("size"),
                                                            F.min_by(node, F.xxhash64("node", F.lit(turn))).alias("hub"))
                .groupBy("shingle").agg(F.max_by(F.struct("hub", F.col("component").alias("done")), F.struct("size", "component")).alias("h"))
                .select("shingle", "h.*"))
    facing = placed.join(hubs, by).where("node <> hub.node" if components is None else "component <> done")
    counted = (facing
               .groupBy("node", "n", "hub").agg(F.count("*").alias("shared"))
               .select(F.col("node").alias("a"), "n", F.col("hub.node").alias("b"), F.col("hub.n").alias("m"), "shared")
               .where(_shares_enough(F.col("shared"), "n", "m")))
    best = F.max_by(F.struct("b", "m", "shared"), F.struct("shared", "b")).alias("best")
    return counted.groupBy("a", "n").agg(best).select("a", "n", "best.*")


def _placed(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The shingles' nodes with their components, dealt by shingle once for all that follows."""
    return (shared.join(looked_up(components), "node", "left")
            .select("shingle", "node", "n", F.coalesce("component", "node").alias("component")).repartition("shingle"))


def _between_components(shared: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes of different components that share enough of their prefixes, and the shingles of many nodes.

    Pairs that share one of the latter, given as (shingle, node, n, component), may be missing.
    """
    placed = _placed(shared, components)
    several = (placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("nodes"))
               .where("least <> most"))
    placed = placed.join(several.select("shingle", "nodes"), "shingle").checkpoint()
    few = placed.where(F.col("nodes") <= FEW_NODES)
    met = few.select("shingle", F.col("component").alias("other"), F.col("node").alias("b"), F.col("n").alias("m"))
    # Of two linked sets the smaller has at least PERCENT of the larger one's size.
    pairs = (few.join(met, "shingle").where(f"component < other and 100 * least(n, m) >= {PERCENT} * greatest(n, m)")
             .groupBy(F.col("node").alias("a"), "n", "b", "m").agg(F.count("*").alias("shared"))
             .where(_shares_enough(F.col("shared"), "n", "m")))
    return pairs, placed.where(F.col("nodes") > FEW_NODES).drop("nodes")


@F.arrow_udf(from_arrow_type(_HASHES))
def _differences(own: pa.Array, hub: pa.Array) -> pa.Array:
    """The shingles that only one of two sets has."""
    return _lists([np.setxor1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)
                   for a, b in zip(own.to_pylist(), hub.to_pylist())], "i8")


def _level(n: str) -> str:
    """SQL for a class of sizes; sets that link are in the same one or in neighbouring ones."""
    return f"cast(floor(ln({n}) / {1.03 * np.log(100 / PERCENT)}) as int)"


def _facing_hubs(placed: DataFrame) -> DataFrame:
    """node, n, component, hub and its size for the hubs of each node's shingles, given as (shingle, node, n, component).

    Each level of sizes has a hub, the node with the most of these shingles.  Nodes of
    the level below face it too, so that nodes which link have one in common.
    """
    often = placed.groupBy("node").agg(F.count("*").alias("often"))
    hubs = (placed.join(often, "node").groupBy("shingle", F.expr(_level("n")).alias("level"))
            .agg(F.max(F.struct("often", "node", "n")).alias("h")).select("shingle", "level", F.col("h.node").alias("hub"), F.col("h.n").alias("size")))
    return (placed.withColumn("level", F.explode(F.expr(f"array({_level('n')}, {_level('n')} + 1)"))).join(hubs, ["shingle", "level"])
            .where("node <> hub").select("node", "n", "component", "hub", "size").distinct())


#: How far a node is from its hub, and how many of its differences it needs to meet all that it links with.  Let x and y
#: link, with dx and dy differences from the hub.  They differ from each other in at most (100 - PERCENT) / (100 + PERCENT)
#: of both sizes together, so they have at least half of what dx + dy exceeds that by in common (`_common`).  If x is too
#: far from the hub to link with it, this bounds what y needs without knowing x (`short`), and x needs the first `long`.
_FAR = f"{100 + PERCENT} * d > {100 - PERCENT} * (n + size)"
_LONG = f"least(d, {100 - PERCENT} * n div {PERCENT} + 1)"
_SHORT = f"least({_LONG}, d + 1 - cast(ceil(({100 + PERCENT} * d + {100 - PERCENT} * (size - n) + 1) / {2 * (100 + PERCENT)}) as int))"
_COMMON = f"({100 + PERCENT} * (d + e) - {100 - PERCENT} * (n + m))"


def _linked_by_hubs(placed: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """All links between different components among nodes that share a shingle, given as (shingle, node, n, component)."""
    facing = _facing_hubs(placed).checkpoint()
    nodes = looked_up(facing.select("node").union(facing.select("hub")).distinct().checkpoint())
    sets = _whole_sets(rows.join(nodes, "node").groupBy("node").agg(F.min(F.struct("doc_id", "hash")).alias("place")), docs)
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_set"))
    described = (facing.join(sets, "node").join(hub_sets, "hub").select(*facing.columns, _differences("shingles", "hub_set").alias("items"))
                 .withColumn("d", F.size("items")).withColumn("far", F.expr(_FAR)).checkpoint())
    near = described.where("not far").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    # Where no node is far from the hub or all are in one component there is nothing more to find.
    open_hubs = (described.groupBy("hub").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max("far").alias("far"))
                 .where("far and least <> most").select("hub"))
    items = described.join(open_hubs, "hub").select("*", F.explode("items").alias("item")).drop("items")
    counts = items.groupBy("hub", "item").agg(F.count("*").alias("nodes")).where("nodes > 1")
    order = Window.partitionBy("hub", "node").orderBy(F.coalesce("nodes", F.lit(1)), "item")
    items = (items.join(counts, ["hub", "item"], "left").withColumn("at", F.row_number().over(order) - 1)
             .where(f"nodes > 1 and at < if(far, {_LONG}, {_SHORT})").checkpoint())
    ours = items.where("far").select("hub", "item", "size", F.col("node").alias("a"), "n", "component", "d", "at")
    theirs = items.where(f"at < {_SHORT}").select("hub", "item", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"),
                                                  F.col("d").alias("e"), F.col("at").alias("place"), F.col("far").alias("both_far"))
    pairs = (ours.join(theirs, ["hub", "item"])
             .where(f"component <> other and (a < b or not both_far) and {_level('greatest(n, m)')} = {_level('size')} "
                    f"and 100 * least(n, m) >= {PERCENT} * greatest(n, m) "
                    f"and {2 * (100 + PERCENT)} * (d - at) >= {_COMMON} and {2 * (100 + PERCENT)} * (e - place) >= {_COMMON}")
             .select("a", "b").distinct())
    return near.union(_of_similar_sets(pairs, sets))


def _components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id, text hash, set size and component of every row with words; doc_id and hash of the others."""
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffles_freed(docs.sparkSession), small_batches(docs.sparkSession):
        return _grouped(docs)


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    common = docs.sparkSession.sparkContext.broadcast(_common_ranks(docs))
    sets = text_function(_SETS, lambda: lambda texts: _sets(texts, common.value), SET_BYTES)
    rows = (docs.select("doc_id", F.xxhash64("text").alias("hash"), sets(F.col("text")).alias("s"))
            .select("doc_id", "hash", "s.*").checkpoint())
    filled = rows.where("n > 0")
    postings = filled.select("node", "n", F.explode("prefix").alias("shingle")).repartition("shingle")
    # Both sides of the join read all columns, so that they share one shuffle.
    node = F.struct("node", "n")
    met = postings.groupBy("shingle").agg(F.min(node).alias("least"), F.max(node).alias("most")).where("least <> most")
    shared = postings.join(met.select("shingle"), "shingle").distinct().checkpoint()
    steps = looked_up(filled.groupBy("node").agg(F.first("steps").alias("steps")).checkpoint())

    links, turn = _linked(_to_hubs(shared), filled, steps, docs), 0
    while True:
        components = connected_components(links)
        more, turn = _linked(_to_hubs(shared, components, turn), filled, steps, docs), turn + 1
        before, links = links.count(), links.union(more)
        if more.count() <= FEW_LINKS * before:
            break
    pairs, crowded = _between_components(shared, connected_components(links))
    links = links.union(_linked(pairs, filled, steps, docs)).union(_linked_by_hubs(crowded, filled, docs))
    components = connected_components(links)

    placed = filled.join(components, "node", "left").select("doc_id", "hash", "n", F.coalesce("component", "node").alias("component"))
    return placed, rows.where("n = 0").select("doc_id", "hash")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    A document's set holds its distinct five-word shingles, words being lower-cased
    (A-Z) runs of anything but ASCII white space; a text of one to four words is one
    shingle.  component_id is the smallest doc_id that can be reached over links,
    the row's own included; rows without an id are reached but never the smallest.
    A text without words, or null, has the size 0 and links with nothing.  Shingles
    and sets are compared by 64-bit hashes.  Other columns are neither read nor returned.
    """
    placed, empty = _components(docs)
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = empty.select("doc_id", F.lit(0).cast("bigint").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return placed.join(least, "component").select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), "component_id").union(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, but only one of each group of `near_duplicate_classes`.

    The one with the smallest doc_id stays; of rows with equal id and text one stays.
    Texts without words belong to no group and all stay.
    """
    placed, _ = _components(docs)
    place = F.struct("doc_id", "hash")
    first = placed.groupBy("component").agg(F.min_by(place, F.struct(F.col("doc_id").isNull(), place)).alias("first"))
    others = placed.join(first, "component").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "hash").distinct()
    repeated = placed.groupBy("doc_id", "hash").count().where("count > 1").select("doc_id", "hash")

    def where_in(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
        named = places.toDF("_place_doc", "_place_hash")
        return rows.join(named, F.expr("doc_id <=> _place_doc and xxhash64(text) = _place_hash"), how)

    left = where_in(docs, looked_up(others.checkpoint()), "left_anti")
    repeated = looked_up(repeated.checkpoint())
    return where_in(left, repeated, "left_anti").union(where_in(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
