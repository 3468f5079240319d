"""Deals rows into shards of equal size, in a uniformly random order.

Shuffling by a random shard number gives shards of random sizes.  Here the number of
rows that each part of the input sends to each shard is drawn first, from the
distribution that a perfect shuffle would give (hypergeometric), so that all sizes come
out exactly.  Then each part permutes its rows and cuts them by these numbers, the rows
move, and each shard permutes what it got.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from hydrotel.operators.ordering import positions
from hydrotel.session import new_run_dir

#: Rows that one task permutes at a time, as a power of two.
PART_BITS = 17
#: Parts whose numbers are drawn together.
PARTS_TOGETHER = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _between(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def uniform(*key: Column) -> Column:
    """A number from 0 to below 1 that only depends on the key."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 53)) / F.lit(float(1 << 53))


def hypergeometric(draws: Column, good: Column, bad: Column, chance: Column) -> Column:
    """How many of `draws` rows are good ones, if drawn from `good` and `bad` ones without putting back.

    `chance` is uniform from 0 to 1.  The probabilities follow from each other, beginning
    with the likeliest number and going up, then down.  Further than ten standard
    deviations away they no longer change a sum of doubles.
    """
    n, r, b = (c.cast("double") for c in (draws, good, bad))
    low, high = F.greatest(F.lit(0), draws - bad), F.least(draws, good)
    mode = F.least(high, F.greatest(low, F.floor((n + 1) * (r + 1) / (r + b + 2))))
    reach = F.ceil(10 * F.sqrt(n * r * b) / F.greatest(r + b, F.lit(1.0))) + 20

    def search(m: Column) -> Column:
        path = F.concat(_between(m, F.least(high, m + reach)), F.reverse(_between(F.greatest(low, m - reach), m - 1)))

        def step(s: Column, k: Column) -> Column:
            up = s["weight"] * (r - k + 1) * (n - k + 1) / (k * (b - n + k))
            down = F.when(k == m - 1, 1.0).otherwise(s["weight"]) * (k + 1) * (b - n + k + 1) / ((r - k) * (n - k))
            return _let(F.when(k == m, 1.0).when(k > m, up).otherwise(down), lambda weight: F.struct(
                weight.alias("weight"), (s["left"] - weight).alias("left"),
                F.coalesce(s["found"], F.when(s["left"] - weight <= 0, k)).alias("found")))

        walk = lambda left: F.aggregate(path, F.struct(F.lit(1.0).alias("weight"), left.alias("left"),
                                                       F.lit(None).cast("bigint").alias("found")), step)
        return F.coalesce(_let(-walk(F.lit(0.0))["left"] * chance, lambda target: walk(target)["found"]), m)

    return _let(mode, search)


def _deal(size: Column, room: Column, *key: Column) -> Column:
    """Draws how many of `size` rows go to each shard, if `room` holds what is left for each one."""
    def one(s: Column, free: Column) -> Column:
        others = s["others"] - free
        return _let(hypergeometric(s["size"], free, others, uniform(*key, F.size(s["counts"]))), lambda n: F.struct(
            (s["size"] - n).alias("size"), others.alias("others"), F.concat(s["counts"], F.array(n)).alias("counts")))

    start = F.struct(size.alias("size"), _total(room).alias("others"), F.array().cast("array<bigint>").alias("counts"))
    return F.aggregate(room, start, one)["counts"]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _communication(parts: Column, room: Column, *key: Column) -> Column:
    """For each part (part, size), in order, its number of rows for each shard."""
    def one(s: Column, p: Column) -> Column:
        return _let(_deal(p["size"], s["room"], *key, p["part"]), lambda counts: F.struct(
            F.zip_with(s["room"], counts, lambda a, b: a - b).alias("room"),
            F.concat(s["rows"], F.array(F.struct(p["part"].alias("part"), counts.alias("counts")))).alias("rows")))

    start = F.struct(room.alias("room"), F.array().cast("array<struct<part:bigint,counts:array<bigint>>>").alias("rows"))
    return F.aggregate(parts, start, one)["rows"]


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """For every `part` with its `size`: its `counts`, one for each shard, and the rows of the `largest` shard.

    Shards differ by one row at most; the first ones are larger.  Groups of parts are
    dealt first, in one task; the parts of each group follow, in a task for each group.
    """
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size("parts") - 1) / PARTS_TOGETHER)), lambda g: F.slice(
        "parts", (g * PARTS_TOGETHER + 1).cast("int"), PARTS_TOGETHER))
    n = F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["size"])
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((n + shards - 1 - s) / shards))
    sums = F.transform("groups", lambda g, i: F.struct(
        i.cast("bigint").alias("part"), F.aggregate(g, F.lit(0).cast("bigint"), lambda a, p: a + p["size"]).alias("size")))
    return (sizes.agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("parts")).where(F.size("parts") > 0)
            .select(groups.alias("groups"), room.alias("room"))
            .select("groups", F.get("room", F.lit(0)).alias("largest"), F.posexplode(_communication(sums, F.col("room"), F.lit(seed), F.lit("group"))).alias("g", "dealt"))
            .select("g", "largest", F.get("groups", "g").alias("parts"), "dealt.counts").repartition("g")
            .select("largest", F.inline(_communication(F.col("parts"), F.col("counts"), F.lit(seed), F.lit("part")))))


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All rows with `shard`, from 0 to `shards` - 1, and `slot`, their place in it, from 0 without gaps.

    Every order of the rows is equally likely, so equal rows are not kept together, and
    any run of slots is a random sample.  Sizes differ by one row at most.  No value of
    a row is looked at: nulls, empty texts and repeated rows are rows like others.
    Columns that are called shard or slot already are replaced.  Rows are written to the
    shared folder once, so that a repeated task finds them in the same order.
    """
    path = new_run_dir(rows.sparkSession, "sharding")
    (rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
     .write.parquet(path))
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", PART_BITS))
    local = stored.withColumn("place", F.row_number().over(
        Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.lit("local"), "at"), "at")))
    sizes = local.groupBy("part").agg(F.max("place").cast("bigint").alias("size"))
    matrix = communication_matrix(sizes, shards, seed)
    ends = F.transform("counts", lambda n, i: _total(F.slice("counts", 1, i + 1)))
    # A shard is permuted in slices of its random order, which are about as large as a part.
    slices = F.shiftright(F.col("largest") - 1, PART_BITS) + 1
    dealt = (local.join(matrix.select("part", ends.alias("ends"), slices.alias("slices")), "part")
             .select("row", "at", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
                     uniform(F.lit(seed), F.lit("shard"), F.col("at")).alias("order"), "slices")
             .withColumn("slice", F.floor(F.col("order") * F.col("slices"))))
    return positions(dealt, ["shard"], ["order", "at"], "slot", ["slice"]).select(
        "row.*", "shard", (F.col("slot") - 1).alias("slot"))
