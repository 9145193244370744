"""Tables that micro-batches keep up to date part by part.

A part is a month or a group of keys.  What batch n writes to a part lies in
``part=<p>/batch=<n>``; a batch reads only the parts it touches, and of them only
what earlier batches wrote.  A batch that runs again after a failure therefore finds
the same rows and replaces its own output: nothing is counted twice.  This takes the
place of streaming state that would have to remember every id for ever.  Rows of a
month lie in order of their day, so a filter on days skips most of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_GROUPS = 64


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a frame while several outputs are written from it."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def month_part(day: str | Column) -> Column:
    """The part of a day."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def part_names(days: Iterable[dt.date | None]) -> set[str]:
    """The parts that hold these days, as ``month_part`` names them."""
    return {"none" if d is None else f"{d:%Y-%m}" for d in days}


def on_days(days: Iterable[dt.date | None]) -> Column:
    """True for rows whose ``day`` is one of these; null is a day of its own."""
    listed = ", ".join(f"date'{d}'" for d in days if d is not None)  # as text: years of days are slow to pass one by one
    known = F.expr(f"day in ({listed})") if listed else F.lit(False)
    return known | F.col("day").isNull() if None in days else known & F.col("day").isNotNull()


class Parts:
    """A table in parts; ``columns`` are its columns as DDL, without ``part``."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, columns
        self._written: set[tuple[str, int]] = set()

    def batches(self) -> dict[str, list[int]]:
        """The numbers of the batches that wrote to each part, in order."""
        files, folder = self._files()
        found: dict[str, list[int]] = {}
        for status in files.globStatus(folder(f"{self.path}/part=*/batch=*")) or []:
            part, batch = status.getPath().toString().split("/")[-2:]
            found.setdefault(part.removeprefix("part="), []).append(int(batch.removeprefix("batch=")))
        return {part: sorted(numbers) for part, numbers in found.items()}

    def read(self, parts: Iterable[str] | None = None, before: int | None = None, latest: bool = False) -> DataFrame:
        """Rows of some parts (default: all) with their ``part``, as earlier batches left them.

        Batches add rows to a log; with ``latest`` each batch's rows replace the part.
        """
        chosen = []
        for part, numbers in self.batches().items():
            if parts is None or part in parts:
                numbers = [n for n in numbers if before is None or n < before]
                chosen += [f"{self.path}/part={part}/batch={n}" for n in (numbers[-1:] if latest else numbers)]
        schema = f"{self.columns}, part string"
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, batch long").option("basePath", self.path).parquet(*chosen).drop("batch")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch's rows, which have a column ``part``; running it again replaces them."""
        order = ["part", "day"] if "day" in rows.columns else ["part"]
        (rows.withColumn("batch", F.lit(batch)).hint("rebalance", "part").sortWithinPartitions(*order).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(self.path))

    def fresh(self, rows: DataFrame, key: str, time: str, batch: int) -> DataFrame:
        """Rows whose ``key`` no earlier batch has written for the same day, each key once, with ``day`` and ``part``."""
        rows = rows.dropDuplicates([key]).withColumn("day", F.to_date(time)).withColumn("part", month_part("day"))
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        stored = self.of_days(days, batch).select("part", key)
        return rows.join(stored, ["part", key], "left_anti")

    def of_days(self, days: list[dt.date | None], before: int | None = None) -> DataFrame:
        """Logged rows of some days."""
        return self.read(part_names(days), before).where(on_days(days))

    def upsert(self, rows: DataFrame, key: str, folds: dict[str, Column], batch: int) -> None:
        """Fold rows into those with the same ``key``; only the groups of keys that occur in ``rows`` are rewritten."""
        rows = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("string"))
        touched = parts_of(rows)
        known = self.read(touched, before=batch, latest=True)
        self.write(known.unionByName(rows).groupBy("part", key).agg(*[fold.alias(name) for name, fold in folds.items()]), batch)
        self._written |= {(part, batch) for part in touched}
        self._drop_replaced()

    def _drop_replaced(self) -> None:
        """Remove what this object wrote and replaced since, but for the version that a rerun of the last batch needs."""
        files, folder = self._files()
        for part, numbers in self.batches().items():
            for number in numbers[:-2]:
                if (part, number) in self._written:
                    files.delete(folder(f"{self.path}/part={part}/batch={number}"), True)
                    self._written.discard((part, number))

    def _files(self):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return folder(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder


def parts_of(rows: DataFrame) -> set[str]:
    """The parts that rows belong to: months or key groups, so never many."""
    return {r["part"] for r in rows.select("part").distinct().collect()}
