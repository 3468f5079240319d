"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from hydrotel.session import new_run_dir


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes a small table and reads it back.

    Unlike a checkpoint it gets its size from the files.  The planner's estimates for
    joins of checkpoints multiply, which over many rounds takes longer than the joins.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it can reach, for every node in `links` (a, b).

    Each round every node takes the smallest label among its neighbours, then the
    label of its label, so that long chains shrink quickly.  Labels are written to
    the shared folder each round; only whether any changed reaches the driver.
    """
    folder = new_run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = _stored(both, f"{folder}/links")
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node")
    labels = _stored(labels, f"{folder}/labels")
    for turn in count():
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, labels["node"] == near["a"])
                .select("node", F.col("label").alias("before"), F.least("label", "near").alias("label")))
        jump = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        following = (step.join(jump, "label", "left")
                     .select("node", "before", F.least("label", F.coalesce("next", "label")).alias("label")))
        following = _stored(following, f"{folder}/{turn}")
        labels = following.select("node", "label")
        if following.where("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "component")
