"""Near-duplicate texts by SimHash fingerprints, found with pivot distance tables.

Each text gets a 64-bit fingerprint: bit i is set when it is set in over half
of the hashes of the text's word shingles.  Texts whose fingerprints differ in
at most ``max_bits`` bits are linked, and links chain into components.

Finding the linked pairs rests on distances to reference fingerprints
(pivots).  By the triangle inequality two fingerprints within k bits differ by
at most k in their distance to any pivot.

* First, rows are grouped by slices of the 64 bits.  Cut into k + 3 slices, two
  fingerprints within k bits agree on at least three of them, so there is a
  group for each choice of three slices, and no linked pair is missed.
* Within a group, a table of distances to many random pivots is computed once
  per fingerprint.  Pairs whose largest coordinate difference exceeds k are
  discarded; the Hamming distance itself is checked only for the survivors.

Equal fingerprints are one row throughout, groups of any size are compared in
bounded blocks, and each block returns no more links than connect its members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import whole_groups
from deskflow.llm.blocks import in_blocks
from deskflow.llm.components import connected_components, forest
from deskflow.llm.storage import keep

SEED = 42
PIVOTS = 24


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one whole text, A-Z lower-cased; words are runs of anything but ASCII white space.

    Repeated shingles count each time.  A text with fewer words than
    ``shingle`` is one shingle; one without words (or null) gets zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())], dtype=np.uint64)
    return _majority(hashes)


_LANES = np.uint64(0x0001000100010001)


def _majority(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes; four 16-bit counters are added at a time."""
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_535):
        block = hashes[part: part + 65_535]
        for shift in range(16):
            lanes = int(((block >> np.uint64(shift)) & _LANES).sum(dtype=np.uint64))
            counts[shift::16] += [(lanes >> (16 * lane)) & 0xFFFF for lane in range(4)]
    return sum(1 << bit for bit in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every row."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch[1].to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch[0], pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id long, fingerprint long"))


def _slices(max_bits: int) -> list[int]:
    """Masks of every choice of three out of max_bits + 3 slices of the 64 bits."""
    cuts = np.linspace(0, 64, max_bits + 4).astype(int)
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts[:-1], cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, 3)]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between fingerprints, enough to connect all that are within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint in column ``fingerprint``.
    """
    pivots = np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)
    signed = [m - (1 << 64) if m >> 63 else m for m in _slices(max_bits)]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("k")).select("fingerprint", "k.*")

    def run(batches):
        for batch, group in whole_groups(batches, ["choice", "bits", "block", "other"]):
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            table = np.bitwise_count(own[:, None] ^ pivots).astype(np.int8)
            a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
            step, first = 1, np.arange(len(own) - 1)
            while len(first := first[first + step < len(own)]) and len(first := first[group[first] == group[first + step]]):
                near = first
                for p in range(PIVOTS):
                    near = near[np.abs(table[near, p] - table[near + step, p]) <= max_bits]
                near = near[np.bitwise_count(own[near] ^ own[near + step]) <= max_bits]
                a, b = np.concatenate([a, own[near].view(np.int64)]), np.concatenate([b, own[near + step].view(np.int64)])
                if len(a) > 2_000_000:
                    a, b = forest(a, b)
                step += 1
            a, b = forest(a, b)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return in_blocks(keyed, ["choice", "bits"], "fingerprint").select(
        "choice", "bits", "block", "other", "fingerprint").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own id included.  Null and empty
    texts have fingerprint zero and link like any other.  Repeated rows each
    return a row.  Rows with a null id are fingerprinted and linked too; their
    group is null only when no member has an id.
    """
    prints = keep(fingerprints(docs, shingle, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    owners = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = owners.groupBy("component").agg(F.min("smallest").alias("component_id"))
    owners = owners.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
