"""Compact fingerprints of texts whose equality in place tells how alike the texts are.

One-permutation MinHash: each word shingle is hashed once; the top bits of its
hash choose a bin and the bin keeps its smallest hash.  Bins that stay empty
take the value of another bin, by an order of bins that is fixed for each empty
bin, so that two texts borrow alike.  Only the low ``BITS`` bits of each bin are
kept.  Bins of unlike texts agree by chance once in 2**BITS; the estimate of
likeness (shared shingles over all shingles) is corrected for that.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.batches import bounded
from deskflow.llm.storage import keep_table
from deskflow.llm.words import Words, scramble

BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 4
SHINGLE = 5
_EMPTY = np.uint64(2**64 - 1)
# For each bin, all bins in the order in which it asks them for a value.
_LENDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def shingle_hashes(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every shingle, number of its text); a text of fewer words is one shingle."""
    counts = np.diff(words.offsets)
    short = np.maximum(size - counts, 0)
    ends = np.repeat(words.offsets[1:], short)
    hashes = np.append(words.hashes(), np.uint64(0))
    code = np.insert(words.code, ends, len(words.distinct))
    counts = counts + short
    text = np.repeat(np.arange(len(counts)), counts)
    mixed = np.zeros(max(len(code) - size + 1, 0), np.uint64)
    spun = hashes[code]
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + spun[k: k + len(mixed)]
    own = text[: len(mixed)] == text[size - 1:]
    return scramble(mixed[own]), text[: len(mixed)][own]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Low bits of every bin, one row per text; null and empty texts have the same one."""
    hashes, text = shingle_hashes(Words(texts))
    bins = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(bins, text * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes << np.uint64(BIN_BITS))
    bins = bins.reshape(-1, BINS)
    row, column = np.nonzero(bins == _EMPTY)
    filled = bins.copy()
    for turn in range(BINS):
        if not len(row):
            break
        lent = bins[row, _LENDERS[column, turn]]
        filled[row, column] = lent
        still = lent == _EMPTY
        row, column = row[still], column[still]
    # A value that several bins share gives other bits in each, so that chance agreement stays independent.
    mixed = scramble(filled + np.arange(BINS, dtype=np.uint64))
    return (mixed & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, one digit per bin."""
    pairs = prints[:, ::2] << 4 | prints[:, 1::2]
    return [row.tobytes().hex() for row in pairs]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated likeness, 0 to 1, of texts with these fingerprints."""
    chance = 1 / (1 << BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _compare(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
    """Fingerprints of texts, of their edited forms, and their likeness to these and to the following texts."""
    edited = []
    for text, after in zip(texts.to_pylist(), following.to_pylist()):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + after[:half])
    own, other, ahead = fingerprints(texts), fingerprints(pa.array(edited, pa.string())), fingerprints(following.slice(len(following) - 1))
    ahead = np.concatenate([own[1:], ahead])
    return pa.record_batch([
        ids, pc.utf8_length(texts).cast(pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
        pa.array(packed(own)), pa.array(packed(other)), pa.array(likeness(own, other)), pa.array(likeness(own, ahead)),
    ], names=[f.split()[0] for f in FIELDS.split(", ")])


FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def neighbour_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text and of an edited form of it, with the likeness of both and to the next text.

    The edited form replaces the last half of the text by the start of the next
    document's, in the order of ids; the last document is followed by the
    first.  Null texts are empty.  Null ids come first; rows with the same id
    follow the order of their texts.  Texts are sorted by ranges of ids, so each
    travels once; only the last document of each range looks to another one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    blank = {f.split()[0]: None for f in FIELDS.split(", ")}
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in (
        "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("part", pa.int32()), ("first", pa.string()), ("last", pa.string())])

    def run(batches):
        """Rows of all but the last document; a row at the end holds the first and the last text."""
        last, first, part = None, None, None
        for batch in bounded(batches, "text", 8 << 20):
            ids, texts, part = batch["id"], batch["text"], batch["part"][0].as_py()
            first = texts[0].as_py() if first is None else first
            if last:
                ids, texts = pa.concat_arrays([last[0], ids]), pa.concat_arrays([last[1], texts])
            n = len(ids) - 1
            if n:
                done = _compare(ids.slice(0, n), texts.slice(0, n), texts.slice(1))
                yield pa.record_batch([*done.columns, *(pa.nulls(n, f.type) for f in list(schema)[-3:])], schema=schema)
            last = ids.slice(n), texts.slice(n)
        if last:
            yield pa.RecordBatch.from_pylist([blank | {
                "doc_id": last[0][0].as_py(), "part": part, "first": first, "last": last[1][0].as_py()}], schema=schema)

    def close(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                yield _compare(one["doc_id"], one["last"], one["first"])

    rows = keep_table(ordered.mapInArrow(run, f"{FIELDS}, part int, first string, last string"))
    ends = rows.where("part is not null")
    order = ends.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                           F.min("part").over(Window.partitionBy())).alias("after"))
    pairs = (ends.select("doc_id", "part", "last").join(order, "part")
             .join(ends.select(F.col("part").alias("after"), "first"), "after").select("doc_id", "last", "first"))
    return rows.where("part is null").drop("part", "first", "last").union(pairs.mapInArrow(close, FIELDS))
