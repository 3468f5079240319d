"""Sharding: exact sizes, no row lost, and numbers that follow the distribution of a perfect shuffle."""

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from hydrotel.llm import sharding


def chance_of(k, draws, good, bad):
    return comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)


def test_draws_follow_the_hypergeometric_distribution(spark):
    cases = [(5, 7, 4), (6, 2, 9), (9, 9, 3), (40, 30, 100)]
    chances = spark.range(2001).select(*[F.lit(v).cast("bigint").alias(n) for n, v in zip("drb", (0, 0, 0))], (F.col("id") / 2001).alias("u"))
    for draws, good, bad in cases:
        found = chances.select(sharding.hypergeometric(*[F.lit(v).cast("bigint") for v in (draws, good, bad)], F.col("u")).alias("k"))
        counts = Counter(r.k for r in found.collect())
        for k in range(max(0, draws - bad), min(draws, good) + 1):
            assert abs(counts[k] / 2001 - chance_of(k, draws, good, bad)) < 0.001, (draws, good, bad, k)


def test_draws_at_the_limits(spark):
    rows = [(0, 5, 5, 0), (5, 0, 9, 0), (5, 9, 0, 5), (9, 5, 4, 5), (0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "d bigint, g bigint, b bigint, want bigint")
    for chance in (0.0, 0.5, 1 - 2**-53):
        assert df.where(sharding.hypergeometric(df["d"], df["g"], df["b"], F.lit(chance)) != df["want"]).isEmpty()
    large = spark.range(50).select(sharding.hypergeometric(
        F.lit(10**9), F.lit(3 * 10**9), F.lit(7 * 10**9), sharding.uniform("id")).alias("k"))
    assert all(abs(r.k - 3 * 10**8) < 6 * 13748 for r in large.collect())


def test_matrix_keeps_both_sums(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARTS_TOGETHER", 4)
    sizes = {part * 10: part * part % 17 for part in range(23)}
    df = spark.createDataFrame(list(sizes.items()), "part bigint, size bigint")
    for shards in (1, 5):
        rows = sharding.communication_matrix(df, shards).collect()
        assert {r.part: sum(r.counts) for r in rows} == sizes
        total = sum(sizes.values())
        assert [sum(c) for c in zip(*(r.counts for r in rows))] == [(total + shards - 1 - s) // shards for s in range(shards)]


def test_input_order_does_not_show(spark):
    """Each eighth of the input spreads evenly over the shards and over the parts of each shard."""
    found = sharding.shuffle_into_shards(spark.range(32000).repartition(5).sortWithinPartitions("id"), 4)
    cells = found.groupBy(F.floor(F.col("id") / 4000), "shard", F.floor(F.col("slot") / 2000)).count().collect()
    assert len(cells) == 8 * 4 * 4 and all(abs(r["count"] - 250) < 6 * 250**0.5 for r in cells)
