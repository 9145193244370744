"""Consecutive numbering of rows in a total order, optionally restarting per group.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead the rows are range-partitioned on (group, order): each range
partition numbers its own rows, the per-partition counts of every group are
turned into starting offsets (a tiny aggregate), and the offsets are added
back.  A group holding a third of all rows is split over many range
partitions, so no task ever sees more than one partition's worth of rows.

The range-partitioned frame is checkpointed to the shared checkpoint folder
before numbering, so a lost executor cannot re-run the sampling with other
boundaries and hand out a number twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PART = "__seq_part"


def sequence_number(df: DataFrame, order: list[str | Column], group: list[str] | None = None,
                    name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = 1, 2, 3 ... following ``order`` (ties must be broken by the caller).

    With ``group`` the numbering restarts at 1 for every group.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(_PART, *group).orderBy(*order_cols)
    numbered = ranged.withColumn("__local", F.row_number().over(local))
    counts = ranged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("__n"))
    by_part = Window.partitionBy(*group).orderBy(_PART) if group else Window.orderBy(_PART)
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in [_PART, *group]], "__offset")
    # Null-safe on the group columns: rows with a null group key are numbered as their own group.
    cond = [numbered[c].eqNullSafe(offsets[f"__o_{c}"]) for c in [_PART, *group]]
    out = numbered.join(offsets, cond)
    return out.withColumn(name, (F.col("__local") + F.col("__offset")).cast("bigint")).drop(
        _PART, "__local", "__offset", *[f"__o_{c}" for c in [_PART, *group]])


def next_in_order(df: DataFrame, key: str, order: list[str], cols: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each of ``cols``: the value on the following row of the same key in ``order``.

    Equivalent to ``lead`` over a window partitioned by ``key``, without
    putting one key's rows into one task: rows are range-partitioned on
    (key, order), ``lead`` runs inside each range partition, and the last
    row of a key in a partition takes the first row of that key in the next
    partition that holds it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) for c in order]
    ranged = (df.repartitionByRange(n, F.col(key), *order_cols)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(_PART, key).orderBy(*order_cols)
    out = ranged.withColumn("__has_next", F.lead(F.lit(True)).over(local))
    for c in cols:
        out = out.withColumn(f"next_{c}", F.lead(c).over(local))
    first_row = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                         *[F.col(c).alias(f"__v_{c}") for c in cols])
    firsts = ranged.groupBy(_PART, key).agg(F.min(first_row).alias("__first"))
    carry = firsts.select(F.col(_PART).alias("__c_part"), F.col(key).alias("__c_key"),
                          F.lead("__first").over(Window.partitionBy(key).orderBy(_PART)).alias("__carry"))
    joined = out.join(carry, out[_PART].eqNullSafe(carry["__c_part"]) & out[key].eqNullSafe(carry["__c_key"]))
    for c in cols:
        joined = joined.withColumn(
            f"next_{c}", F.when(F.col("__has_next").isNotNull(), F.col(f"next_{c}")).otherwise(F.col(f"__carry.__v_{c}")))
    return joined.drop(_PART, "__has_next", "__c_part", "__c_key", "__carry")
