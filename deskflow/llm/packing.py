"""Pack tokenized documents into fixed-length sequences: cutting stock by column generation.

Documents are cut into pieces of at most one sequence.  Pieces are counted by
length class; a pattern says how many pieces of each class share a sequence.  A
linear program picks how often to use which pattern so that all pieces find a
place in as few sequences as possible.  New patterns are found when needed:
the program's prices value each class, and a knapsack by dynamic programming
finds the most valuable pattern.  The solution is rounded down, what remains is
placed first-fit, and the documents of each class, ranked, take the places.

The program sees only the histogram of lengths, whose size is fixed, so its cost
does not depend on the number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.batches import bounded
from deskflow.llm.encoding import encoder, ids_crc32
from deskflow.llm.storage import keep
from deskflow.operators.sequencing import sequence_number


SLICE_BYTES = 3 << 20  # of texts that a worker encodes at a time
KNOWN_WORDS = 300_000  # that a worker remembers, about 60 MB


def best_pattern(widths: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable pieces that fit, as (value, pieces per class)."""
    worth = np.zeros(room + 1)  # of one piece of each width; width 1 of no worth stands for an empty place
    worth[widths] = prices
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        options = value[size - 1:: -1] + worth[1: size + 1]
        last[size] = width = int(options.argmax()) + 1
        value[size] = options[width - 1]
    index = {int(w): i for i, w in enumerate(widths)}
    pattern, size = np.zeros(len(widths), np.int64), room
    while size > 0:
        if worth[last[size]] > 0:
            pattern[index[int(last[size])]] += 1
        size -= last[size]
    return float(value[room]), pattern


def solve_patterns(widths: np.ndarray, demand: np.ndarray, room: int, slack: float = 1e-3, most: int = 5000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, nearly the fewest sequences (fractions allowed).

    Simplex method on the patterns; starts from patterns of a single class.
    Ends when the prices prove that no more than the share ``slack`` can be
    saved, or after ``most`` patterns, with a feasible solution either way.
    """
    patterns = [np.eye(len(widths), dtype=np.int64)[i] * (room // w) for i, w in enumerate(widths)]
    inverse = np.diag([1 / (room // w) for w in widths]).astype(float)
    times = inverse @ demand
    for _ in range(most):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(widths, prices, room)
        if value <= 1 + slack:
            break
        column = inverse @ pattern
        usable = np.flatnonzero(column > 1e-9)
        out = usable[np.argmin(times[usable] / column[usable])]
        step = times[out] / column[out]
        times = times - step * column
        times[out] = step
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        patterns[out] = pattern
    return list(zip(patterns, np.maximum(times, 0)))


def plan_sequences(widths: list[int], demand: list[int], room: int) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of sequences per pattern that hold all pieces: [({class: pieces}, sequences)]."""
    sizes, open_ = np.array(widths, np.int64), np.array(demand, np.int64)
    plan = []
    if len(sizes):
        for pattern, times in solve_patterns(sizes, open_, room):
            fits = [open_[c] // pattern[c] for c in np.flatnonzero(pattern)]
            if n := int(min([times + 1e-6, *fits])):
                plan.append((pattern, n))
                open_ = open_ - n * pattern
    while open_.any():  # at most about one sequence for each pattern is left
        pattern, free = np.zeros_like(open_), room
        for c in np.argsort(-sizes):
            pattern[c] = min(open_[c], free // sizes[c])
            free -= pattern[c] * sizes[c]
        n = int(min(open_[c] // pattern[c] for c in np.flatnonzero(pattern)))
        plan.append((pattern, n))
        open_ = open_ - n * pattern
    return [({int(c): int(p[c]) for c in np.flatnonzero(p)}, n) for p, n in plan]


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Cut each document's ids (with ``end_id``) into pieces of ``length`` and a shorter last one."""
    def run(batches):
        for batch in bounded(batches, "text", SLICE_BYTES):
            ids, offsets = encoder(tokenizer, KNOWN_WORDS).encode(batch["text"], end_id)
            sizes = np.diff(offsets)
            count = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
            size = np.minimum(sizes[doc] - start, length)
            at = offsets[doc] + start
            yield pa.record_batch([
                batch["id"].take(pa.array(doc)), pa.array(start), pa.array(size),
                pa.array([ids_crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())], pa.int64()),
                pa.array(sizes[doc])], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, grain: int = 8,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and offset there.

    Pieces of a sequence follow one another from offset 0.  ``grain`` is the
    width of a length class in tokens; smaller ones pad less and take longer to
    plan.  Null and empty texts are one piece that holds the end id.  Repeated
    rows are packed each time.  An empty table gives no rows.
    """
    pieces = keep(token_pieces(docs, tokenizer, length, end_id, id_col, text_col)
                  .withColumn("width", F.ceil(F.col("length") / grain).cast("int")))
    counts = {r["width"]: r["n"] for r in pieces.groupBy("width").agg(F.count(F.lit(1)).alias("n")).collect()}
    widths = sorted(counts)
    plan = plan_sequences(widths, [counts[w] for w in widths], length // grain)

    # For each class the patterns that hold it, in turn: from which rank on, pieces per sequence, first sequence.
    places: dict[int, list[tuple[int, int, int]]] = {w: [] for w in widths}
    taken, first = dict.fromkeys(widths, 0), 0
    for pattern, times in plan:
        for c, per in pattern.items():
            places[widths[c]].append((taken[widths[c]], per, first))
            taken[widths[c]] += per * times
        first += times

    def place(batches):
        for batch in batches:
            width, rank = batch["width"].to_numpy(), batch["rank"].to_numpy() - 1
            sequence = np.zeros(len(rank), np.int64)
            for w in np.unique(width):
                mine = width == w
                table = np.array(places[int(w)], np.int64)
                row = table[np.searchsorted(table[:, 0], rank[mine], side="right") - 1]
                sequence[mine] = row[:, 2] + (rank[mine] - row[:, 0]) // row[:, 1]
            yield batch.append_column("sequence_id", pa.array(sequence))

    ranked = sequence_number(pieces, ["doc_id", "start", "ids_crc32"], group=["width"], name="rank")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    placed = ranked.mapInArrow(place, f"{fields}, sequence_id long")
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
