"""Exact duplicates by Grace hash partitioning: no two texts are called equal on a hash alone.

Texts are dealt by hash to buckets, and a bucket's texts go through an
open-addressing table that compares them in full (Python's dict is one).  A table
takes texts up to a size; what finds no room is spilled and dealt to new buckets in
the next round, until every bucket fits.

Tasks drop the copies within their own part of the input before anything is
dealt, so a text that makes up a third of all rows travels once per task.  If
that is still very often, its copies are first dealt to several buckets and the
survivors meet in the next round.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import bounded
from deskflow.llm.storage import keep, keep_table

TABLE_BYTES = 64 << 20  # of texts in one table
CROWD = 1000  # copies of a text that one bucket takes in one round
SLICE_BYTES = 4 << 20
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def normalised(text: str | None) -> bytes:
    """UTF-8 of a text with each run of ASCII white space as one space; null is an empty text."""
    data = (text or "").encode().translate(_SPACES)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


class TextTable:
    """First row of each text, for texts of up to ``room`` bytes together."""

    def __init__(self, room: int):
        self.rows: dict[bytes, int] = {}
        self.room = room

    def first(self, text: bytes, row: int) -> int | None:
        """The row that came with this text first, or None if the text is new and the table full."""
        found = self.rows.get(text)
        if found is None and self.room > 0:
            self.rows[text] = found = row
            self.room -= len(text)
        return found


def _scatter(docs: DataFrame, room: int) -> DataFrame:
    """(row, doc_id, digest, first, text): ``first`` is the row of the task with the same text; it alone keeps it."""
    def run(batches):
        row = TaskContext.get().partitionId() << 33
        table = TextTable(room)
        for batch in bounded(batches, "text", SLICE_BYTES):
            texts = [normalised(t.as_py()) for t in batch["text"]]
            rows = range(row, row + len(texts))
            firsts = [table.first(t, r) for t, r in zip(texts, rows)]
            firsts = [r if f is None else f for f, r in zip(firsts, rows)]  # no room: the next rounds compare it
            yield pa.record_batch([
                pa.array(rows, pa.int64()), batch["id"], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                pa.array(firsts, pa.int64()), pa.array([t if f == r else None for t, f, r in zip(texts, firsts, rows)], pa.binary()),
            ], names=["row", "doc_id", "digest", "first", "text"])
            row += len(texts)

    return docs.mapInArrow(run, "row long, doc_id long, digest binary, first long, text binary")


def _match(texts: DataFrame, buckets: int, turn: int, room: int, crowd: int) -> DataFrame:
    """(row, first, again, digest, text): one round of dealing ``texts`` and comparing them within buckets.

    Rows marked ``again`` keep their text for the next round: those without room
    and the first ones of texts that were dealt to several buckets.
    """
    # As a written table the list has a size that Spark knows; a short one is broadcast and leaves the texts in place.
    crowds = keep_table(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > crowd))
    shares = F.coalesce(F.ceil(F.col("copies") / crowd), F.lit(1))
    dealt = (texts.join(crowds, "digest", "left")
             .select("row", "digest", "text", (shares > 1).alias("shared"), F.pmod(F.xxhash64("row"), shares).alias("share"))
             .repartition(buckets, F.xxhash64(F.lit(turn), "digest", "share")))

    def run(batches):
        table = TextTable(room)
        for batch in bounded(batches, "text", SLICE_BYTES):
            rows, texts = batch["row"].to_pylist(), batch["text"].to_pylist()
            firsts = [table.first(t, r) for t, r in zip(texts, rows)]
            again = [f is None or (s and f == r) for f, r, s in zip(firsts, rows, batch["shared"].to_pylist())]
            firsts = [r if f is None else f for f, r in zip(firsts, rows)]
            yield pa.record_batch([batch["row"], pa.array(firsts, pa.int64()), pa.array(again, pa.bool_()), batch["digest"],
                                   pa.array([t if a else None for t, a in zip(texts, again)], pa.binary())],
                                  names=["row", "first", "again", "digest", "text"])

    return dealt.mapInArrow(run, "row long, first long, again boolean, digest binary, text binary")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", room: int = TABLE_BYTES,
                crowd: int = CROWD) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal if only the kind and amount of ASCII white space between
    their words, before or behind them differs, but not its presence.  Of equal
    texts the row with the smallest id is kept, null being the largest; of rows
    with the same id and text just one is ``kept``.  A null text counts as an
    empty one.  An empty table gives no rows.
    """
    rows = keep_table(_scatter(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), room))
    texts = rows.where("text is not null").select("row", "digest", "text")
    owners = rows.where("text is not null").select("row", F.col("row").alias("owner"))
    turn = 0
    while size := texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]:
        found = keep_table(_match(texts, 1 + 2 * size // room, turn, room, crowd))
        later = found.select(F.col("row").alias("owner"), F.col("first").alias("_first"))
        owners = owners.join(later, "owner", "left").select("row", F.coalesce("_first", "owner").alias("owner"))
        texts = found.where("again").select("row", "digest", "text")
        turn += 1

    low = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    parts = rows.groupBy("first").agg(low.alias("low"), F.count(F.lit(1)).alias("n"))
    parts = keep(parts.join(owners.withColumnRenamed("row", "first"), "first"))
    groups = parts.groupBy("owner").agg(F.min("low").alias("low"), F.sum("n").alias("group_size"))
    named = parts.select("first", "owner").join(groups, "owner").select("first", "low", "group_size")
    return rows.select("row", "doc_id", "digest", "first").join(named, "first").select(
        "doc_id", F.col("low.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("low.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
