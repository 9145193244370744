"""Access to the business tables as DataFrames.

``Tables(spark, source)`` reads ``<source>/<name>.parquet`` with the declared
schema (no schema inference, so a scan of many files costs no extra job),
or takes DataFrames from a mapping, which is how tests feed hand-made rows.
Reads are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.schema import SCHEMAS, struct_of

# Default business time of all jobs.
AS_OF = "2026-06-15 00:00:00"

Source = str | Mapping[str, DataFrame] | list | tuple


class Tables:
    """The raw tables of one data set."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source | Tables") -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, source)

    def path(self, name: str) -> str:
        """Parquet location of a table; with several folders the first one holding it wins."""
        if isinstance(self.source, str):
            return f"{self.source.rstrip('/')}/{name}.parquet"
        if isinstance(self.source, (list, tuple)):
            for folder in self.source:
                candidate = f"{folder.rstrip('/')}/{name}.parquet"
                if path_exists(self.spark, candidate):
                    return candidate
            raise FileNotFoundError(f"{name} in none of {self.source}")
        raise TypeError("in-memory tables have no path")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if isinstance(self.source, (str, list, tuple)):
                df = self.spark.read.schema(struct_of(name)).parquet(self.path(name))
            else:
                df = self.source[name]
            self._frames[name] = df
        return self._frames[name]

    def optional(self, name: str, schema: str) -> DataFrame:
        """A table that an earlier run may have written; without rows where there is none."""
        folders = [self.source] if isinstance(self.source, str) else self.source
        if isinstance(folders, Mapping):
            return folders.get(name, self.spark.createDataFrame([], schema))
        for folder in folders:
            path = f"{folder.rstrip('/')}/{name}.parquet"
            if path_exists(self.spark, path):
                return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def as_of_value(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """Business time as a Python datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(as_of)


def now_col(as_of) -> "F.Column":
    """Business time as a timestamp literal (independent of the session time zone)."""
    return F.lit(as_of_value(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def today_col(as_of) -> "F.Column":
    """Business day as a date literal."""
    return F.lit(as_of_value(as_of).date())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
