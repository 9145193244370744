"""Files on storage that all executors share, and the folder for them.

Spark writes every table of this package; the functions here serve the
formats that Spark has no writer for (web archives, token shards).  They go
through Arrow's file systems, so the shared folder may be a mounted path or a
store that Arrow reaches by URI.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from deskflow.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, as a URI or path (not created yet)."""
    ensure_checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder once; later reads don't repeat the work before it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow file system and path within it; ``file:/x`` and plain paths are the mounted file system."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@contextmanager
def replaced_file(path: str):
    """Write a file under another name and move it into place at the end.

    A task that runs twice, after a lost executor or beside a slow copy of
    itself, thus leaves one whole file.
    """
    store, name = open_store(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    draft = f"{name}.{uuid.uuid4().hex[:8]}.draft"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, name)


def keep_table(df: DataFrame) -> DataFrame:
    """Like ``keep``, as a compressed Parquet table; for wide rows."""
    path = shared_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
