"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the sides of random planes on which it lies and
sorts all vectors by these bits, read as one long word.  Vectors that point the
same way have many first bits in common and come to stand close together, so
each is compared with the ``window`` next ones only.  Passes with other planes
find what one pass parts; all pairs that pass the exact cosine test are united.

How many passes it takes depends on the table: the more vectors there are, and
the more of them point one way, the more bits two vectors must share to stand
within a window.  The first passes measure that number of bits; from it follows
how many passes find the wanted share (``recall``) of the linked pairs.

A last step counts links exactly: members of each group found are compared with
one another in bounded blocks, so that groups larger than any window lose no
link.  Equal vectors are compared once, as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import whole_groups
from deskflow.llm.blocks import in_blocks
from deskflow.llm.components import connected_components, forest
from deskflow.llm.storage import keep_table

PLANES = 48
ROUND = 16  # passes shuffled at once


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def passes_needed(bits: np.ndarray, rows: np.ndarray, least: float, recall: float) -> int:
    """Passes that find the share ``recall`` of pairs with cosine ``least``.

    ``rows[i]`` vectors surely meet those with which they share ``bits[i]``
    bits; a negative number stands for vectors whose window was cut short.
    A crowded vector may be so in every pass, so chances are not averaged
    between vectors.
    """
    whole = bits >= 0
    if not rows[whole].sum():
        return ROUND
    same_side = 1 - np.arccos(min(1.0, least)) / np.pi
    missed = 1 - same_side ** bits[whole] * rows[whole].sum() / rows.sum()
    share = rows[whole] / rows[whole].sum()
    passes = 1
    while (share * missed ** passes).sum() > 1 - recall:
        passes += 1
    return passes


def projection_links(vectors: DataFrame, least: float, recall: float, window: int) -> DataFrame:
    """Links (a, b) between ids of vectors with cosine ``least`` or more that meet in a window of any pass."""
    count = vectors.count()
    first = keep_table(_pass_links(vectors, count, least, range(ROUND), window))
    crowd = first.where("bits is not null").groupBy("bits").agg(F.sum("n").alias("n")).collect()
    passes = passes_needed(np.array([r["bits"] for r in crowd]), np.array([r["n"] for r in crowd]), least, recall)
    links = first
    for start in range(ROUND, passes, ROUND):
        links = links.union(keep_table(_pass_links(vectors, count, least, range(start, min(start + ROUND, passes)), window)))
    return links.where("bits is null").select("a", "b")


def _pass_links(vectors: DataFrame, count: int, least: float, turns: range, window: int, seed: int = 42) -> DataFrame:
    """Rows (a, b) of links found in some passes, and rows (bits, n): n vectors meet all that share ``bits`` bits with them.

    Vectors of tight groups, whose whole window is linked to them, are left
    out of the latter: what is near one of them is near others too.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(parts, count * len(turns) // (8 * window)))  # few windows are cut by the end of a partition

    def hashed(batches):
        for batch in batches:
            for size in np.unique(batch["size"]):
                rows = batch.filter(pa.compute.equal(batch["size"], int(size)))
                unit = _unit(rows["vector"])
                for turn in turns:
                    planes = np.random.default_rng([seed, turn, int(size)]).standard_normal((int(size), PLANES))
                    key = ((unit @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64)[::-1]))
                    yield pa.record_batch([pa.array(np.full(len(unit), turn, np.int32)), rows["size"], pa.array(key), rows["id"], rows["vector"]],
                                          names=["turn", "size", "key", "id", "vector"])

    def run(batches):
        tail, far = None, window + 1
        crowd = np.zeros(PLANES + 2, np.int64)  # by bits
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = pa.concat_batches([tail, batch]) if tail else batch
            tail = joined.slice(max(0, joined.num_rows - far))
            ids, turn, size, key = (joined[c].to_numpy() for c in ("id", "turn", "size", "key"))
            a, b, behind = [], [], 0
            for length in np.unique(size):
                at = np.flatnonzero(size == length)
                unit = _unit(joined["vector"].take(pa.array(at)))
                for step in range(1, min(far, len(at) - 1) + 1):
                    near = np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least
                    same = turn[at[:-step]] == turn[at[step:]]
                    if step == far:  # the first one out of reach: to meet, two vectors must share one bit more than with it
                        apart = (key[at[:-far]] ^ key[at[far:]])[same & ~near]
                        crowd += np.bincount(PLANES + 1 - np.frexp(apart.astype(np.float64))[1], minlength=len(crowd))
                        behind = behind + same.sum()
                    a.append(ids[at[:-step]][near & same])
                    b.append(ids[at[step:]][near & same])
            crowd[0] += max(0, joined.num_rows - far) - behind  # no vector of the pass is out of reach
            if a:
                a, b = forest(np.concatenate(a), np.concatenate(b))
                yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.int64())],
                                      names=["a", "b", "bits", "n"])
        if tail:
            bits, n = np.append(np.arange(len(crowd)), -1).astype(np.int32), np.append(crowd, tail.num_rows)
            yield pa.record_batch([pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int64()), pa.array(bits), pa.array(n)],
                                  names=["a", "b", "bits", "n"])

    keyed = vectors.mapInArrow(hashed, f"turn int, size int, key long, id long, vector {vectors.schema['vector'].dataType.simpleString()}")
    return (keyed.repartitionByRange(parts, "turn", "size", "key").sortWithinPartitions("turn", "size", "key", "id")
            .mapInArrow(run, "a long, b long, bits int, n long"))


def vector_groups(table: DataFrame, least: float = 0.95, recall: float = 0.999, window: int = 32,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row, linking vectors with cosine ``least`` or more.

    ``n_links`` counts the other rows linked directly; ``component_id`` is the
    smallest id reachable, the row's own included; ``kept`` marks the row with
    that id.  Null or zero vectors, and those with a null, infinite or NaN
    component, link with nothing, nor do vectors of different lengths with one
    another.  Repeated rows link with each other like other equal vectors.
    ``recall``, below 1, is the share of pairs just at ``least`` to be found.
    """
    real = "double" if table.schema[vector_col].dataType.elementType.simpleString() == "double" else "float"
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(f"array<{real}>").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False))
    # -0.0 and 0.0 are the same direction.
    rows = keep_table(rows.select("vec_id", F.when(usable, F.transform("vector", lambda x: x + F.lit(0).cast(real))).alias("vector"))
                      .withColumn("digest", F.xxhash64("vector")))
    found = rows.where("vector is not null")
    classes = keep_table(found.groupBy("vector").agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
                         .withColumn("id", F.coalesce(F.monotonically_increasing_id(), F.lit(0)))
                         .withColumn("size", F.size("vector")))
    groups = connected_components(projection_links(classes, least, recall, window)).withColumnRenamed("node", "id")

    def count(batches):
        """Copies linked to each class by one pair of blocks."""
        for batch, group in whole_groups(batches, ["component", "block", "other"], rows=8192):
            ids, copies = batch["id"].to_numpy(), batch["copies"].to_numpy()
            side, block, other = (batch[c].to_numpy() for c in ("own", "block", "other"))
            links = np.zeros(len(ids), np.int64)
            edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
            for start, stop in zip(edges[:-1], edges[1:]):
                unit = _unit(batch["vector"].slice(start, stop - start))
                near = unit @ unit.T >= least
                np.fill_diagonal(near, False)
                if block[start] != other[start]:  # pairs within a block are counted where it meets itself
                    near &= side[start:stop, None] != side[None, start:stop]
                links[start:stop] = near @ copies[start:stop]
            yield pa.record_batch([pa.array(ids), pa.array(links)], names=["id", "links"])

    members = in_blocks(classes.join(groups, "id").select("component", "id", "copies", "vector"), ["component"], "id")
    linked = (members.select("component", "block", "other", "own", "id", "copies", "vector").mapInArrow(count, "id long, links long")
              .groupBy("id").agg(F.sum("links").alias("links")))
    smallest = classes.join(groups, "id").groupBy("component").agg(F.min("smallest").alias("low"))
    known = (classes.join(groups, "id", "left").join(smallest, "component", "left").join(linked, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("low", "smallest").alias("component_id")))
    joined = rows.join(known.withColumn("digest", F.xxhash64("vector")), ["digest", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
