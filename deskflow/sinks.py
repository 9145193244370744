"""Writing job results: replaced tables, appended sinks, and the notifications sink.

A job never overwrites the folder it reads from; it writes the new version
of each changed table into its own output folder as ``<name>.parquet``.
Reading ``[output, input]`` as a layered source then sees the new tables
first, which is how a second run (or the next job of a chain) continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.tables import path_exists

NOTIFICATION_COLUMNS = "kind string, ref_id bigint, member_id bigint, recipient string, subject string, " \
                       "message string, created_at timestamp_ntz"


def settled(rows: DataFrame) -> DataFrame:
    """What a job has found, worked out once for all that it writes and returns."""
    return rows.checkpoint(eager=True)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write (replace) a table in an output folder."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return path


def append_new(spark: SparkSession, df: DataFrame, folder: str, name: str, keys: list[str]) -> DataFrame:
    """Append only rows whose keys are not in the sink yet; returns the rows appended.

    The new rows are materialised before the append, so the anti-join never
    reads the files it is writing.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fresh = df
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys).distinct()
        fresh = df.join(existing, keys, "left_anti").select(*df.columns).checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def notifications(df: DataFrame, kind: str, ref_id: str | None, recipient, subject, message,
                  created_at) -> DataFrame:
    """Shape job output rows as notification rows."""
    def col(v):
        return v if not isinstance(v, str) else F.lit(v)

    member = F.col("member_id") if "member_id" in df.columns else F.lit(None)
    return df.select(
        F.lit(kind).alias("kind"),
        (F.col(ref_id) if ref_id else F.lit(None)).cast("bigint").alias("ref_id"),
        member.cast("bigint").alias("member_id"),
        col(recipient).alias("recipient"),
        col(subject).cast("string").alias("subject"),
        col(message).cast("string").alias("message"),
        col(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def post_notifications(spark: SparkSession, rows: DataFrame, folder: str,
                       keys: tuple[str, ...] = ("kind", "ref_id", "created_at")) -> DataFrame:
    """Append notification rows, skipping rows whose keys were already posted.

    Reminders about one booking or membership use keys (kind, ref_id), so a
    later run never reminds the same thing twice; periodic notices use
    (kind, created_at), so re-running one period posts nothing new.
    """
    return append_new(spark, rows, folder, "notifications", list(keys))
