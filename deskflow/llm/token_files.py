"""Encode a corpus into token shards, in the order of document ids, and read them back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.batches import bounded
from deskflow.llm.encoding import encoder, ids_crc32
from deskflow.llm.storage import keep, open_store, replaced_file
from deskflow.llm.wavelet import TokenShard, write_shard

SHARD_TOKENS = 1 << 22


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, and return (part, shard, path, n_tokens) of the files.

    Texts are dealt out by ranges of document ids, so files in the order of
    (part, shard) hold them in ascending order; null ids come first, and rows
    with the same id follow the order of their texts.  Null texts are empty.
    A file ends with the document that reaches ``shard_tokens``.  An empty
    table gives no files.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
               .select(F.spark_partition_id().alias("part"), "id", "text"))

    def run(batches):
        held, shard, part = [], 0, None

        def flush():
            path = f"{folder}/tokens-{part:06d}-{shard:05d}.twm"
            ids = np.concatenate([h[1] for h in held])
            with replaced_file(path) as out:
                write_shard(out, ids, np.cumsum(np.concatenate([h[2] for h in held])), [d for h in held for d in h[0]])
            return pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "path": path, "n_tokens": len(ids)}])

        size = 0
        for batch in bounded(batches, "text"):
            part = batch["part"][0].as_py()
            doc_ids = batch["id"].to_pylist()
            ids, offsets = encoder(tokenizer).encode(batch["text"], end_id)
            ids = ids.astype(np.uint32 if ids.max() >> 16 else np.uint16)
            start = 0
            while start < len(doc_ids):
                stop = min(int(np.searchsorted(offsets, offsets[start] + shard_tokens - size)), len(doc_ids))
                stop = max(stop, start + 1)
                held.append((doc_ids[start:stop], ids[offsets[start]: offsets[stop]], np.diff(offsets[start: stop + 1])))
                size += int(offsets[stop] - offsets[start])
                start = stop
                if size >= shard_tokens:
                    yield flush()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield flush()

    return keep(ordered.mapInArrow(run, "part long, shard long, path string, n_tokens long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` is the number of ids before the document in all files together.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None) as file:
                    shard = TokenShard(file.read())
                ids, ends = shard.tokens(), shard.doc_ends
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.record_batch([
                    pa.array(shard.doc_ids, pa.int64()), pa.array(starts + base), pa.array(np.asarray(ends - starts)),
                    pa.array([ids_crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(tasks, "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
