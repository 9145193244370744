"""Time that is covered by at least one of many intervals, without comparing intervals with each other.

Intervals are cut at full hours or days, and only pieces of the same key and hour or day
are put in order.  A key that holds a third of all intervals is thereby spread over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def clock_micros(at: str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, whatever the session's zone."""
    seconds = F.hour(at) * 3600 + F.minute(at) * 60
    return (F.unix_date(F.to_date(at)).cast("long") * DAY + seconds.cast("long") * SECOND
            + (F.expr(f"extract(second from {at})") * SECOND).cast("long"))


def day_of(micros: str) -> Column:
    """The day that holds a moment given by ``clock_micros``."""
    return F.date_from_unix_date(((F.col(micros) - F.pmod(F.col(micros), F.lit(DAY))) / DAY).cast("int"))


def by_hour(df: DataFrame, every: int = 1) -> DataFrame:
    """Intervals ``start`` up to ``stop`` in microseconds cut at full hours, or with ``every=24`` only at midnight.

    ``hour`` is the last such cut at or before the piece.  Intervals without
    length, or with an open end, have no pieces.
    """
    step = every * HOUR
    full = lambda at: at - F.pmod(at, F.lit(step))
    start, stop, hour = F.col("start"), F.col("stop"), F.col("hour")
    cut = df.where(stop > start).withColumn("hour", F.explode(F.sequence(full(start), full(stop - 1), F.lit(step))))
    return cut.withColumns({"start": F.greatest(start, hour), "stop": F.least(stop, hour + step)})


def covered(df: DataFrame, key: str, every: int = 1) -> DataFrame:
    """The time that any interval of a key covers, cut as by ``by_hour``: pieces (key, hour, start, stop) with gaps between them.

    Intervals that overlap or touch become one piece, so a key with many
    intervals at the same time has few pieces.
    """
    # A piece begins after all earlier intervals have stopped, and ends where the next interval begins later.
    in_order = Window.partitionBy(key, "hour").orderBy("start")
    seen = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("seen").isNull() | (F.col("start") > F.col("seen")), F.col("start"))
    return (by_hour(df.select(key, "start", "stop"), every)
            .withColumns({"seen": seen, "next": F.lead("start").over(in_order)})
            .select(key, "hour", F.max(begins).over(in_order).alias("start"), F.greatest("stop", "seen").alias("stop"), "next")
            .where(F.col("next").isNull() | (F.col("next") > F.col("stop"))).drop("next"))


def hours(micros: Column, type: str) -> Column:
    """Microseconds as hours, rounded half up to two decimals from the exact time."""
    hundredth = HOUR // 100
    rest = F.pmod(micros + hundredth // 2, F.lit(hundredth))
    return (((micros + hundredth // 2 - rest) / hundredth).cast("decimal(20,0)") / 100).cast(type)
