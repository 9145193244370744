"""Groups of any size dealt out as pairs of bounded blocks, so that a task can compare all members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(df: DataFrame, group: list[str], member: str, size: int = 2048) -> DataFrame:
    """Rows of groups of two or more, once for each pair of blocks (``block``, ``other``) that holds their ``own``.

    A group of n members is cut into n / ``size`` blocks by a hash of
    ``member``; each pair of blocks is then a unit of work of about twice
    ``size`` rows that any task can take, so a group that holds a third of all
    rows is spread over the cluster.  Usual groups are one block.  Rows come
    sorted by group and pair within each partition.
    """
    counts = (df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .withColumn("_blocks", F.ceil(F.col("_n") / size).cast("int")).drop("_n"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    dealt = (df.join(counts, group).withColumn("_own", own)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumns({"block": F.least("_own", "_with"), "other": F.greatest("_own", "_with")})
             .withColumnRenamed("_own", "own").drop("_with", "_blocks"))
    keys = [*group, "block", "other"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys)
