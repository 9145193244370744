"""Connected components of links, without gathering links or components anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.storage import keep


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between ids by as few as connect the same ids: each to the smallest of its component."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every id that has a link; component is the smallest id reachable.

    Alternates two steps until nothing changes: every node passes the smallest
    id that it knows to its larger neighbours, then to its smaller ones.  The
    number of rounds grows with the logarithm of the longest path.  A node
    with very many links is never gathered in one task: minima are partial
    aggregates, and Spark splits the skewed side of the joins.  Null ends and
    links of a node to itself count as no link.
    """
    edges = keep(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where("u <> v and u is not null and v is not null").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        up = (both.where("v > u").join(low, "u")
              .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = keep(down.union(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Each edge now leads from a node to the smallest of its component.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
