"""Periodic runs: stretches of text where the same few words come again and again.

A run of period q repeats each word q places later.  For its first word and the
word q places on, everything up to the run's end is the same, so the two are
neighbours among the places that share such a long passage.  The method visits
those places in falling order of the passage length: suffixes sorted side by side
are the edges of a tree, edges are taken from the longest common prefix down as
in Kruskal's algorithm, and each class of places is an ordered set.  When two
classes join, places that become neighbours no further apart than their common
prefix seed a run.

Only words that start a passage of five words found elsewhere in the same text
can seed a run of six or more, so all others are left out from the start.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import bounded
from deskflow.llm.words import Words, scramble

LEAST_WORDS = 6  # of a run
LEAST_ROUNDS = 4
PASSAGE = 5  # words that a run's first word shares with a later one, at least
SLICE_BYTES = 4 << 20


def repeated_passages(code: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, number of the passage there) where ``PASSAGE`` words occur again in the same text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.flatnonzero(np.arange(len(code)) + PASSAGE <= offsets[1:][text])
    mixed = scramble(text[places].astype(np.uint64) + np.uint64(1))
    for k in range(PASSAGE):
        mixed = scramble(mixed + code[places + k].astype(np.uint64))
    order = np.argsort(mixed)
    same = np.diff(mixed[order]) == 0
    places = np.sort(places[order[np.append(same, False) | np.insert(same, 0, False)]]) if len(order) else places
    number = text[places]  # now exactly, without hashes
    for k in range(PASSAGE):
        number = _dense(number.astype(np.int64) << 32 | code[places + k])
    return places, number


def _dense(keys: np.ndarray) -> np.ndarray:
    """Keys as numbers 0, 1, 2 ... in the same order."""
    order = np.argsort(keys)
    out = np.empty(len(keys), np.int64)
    if len(keys):
        out[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
    return out


def sorted_suffixes(places: np.ndarray, number: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(indexes of ``places`` in suffix order, common prefix of each with the next, in words).

    Ranks double the length they cover in each round.  A place outside
    ``places`` is unlike any other and ends the comparison.
    """
    index = np.full(size + 1, -1, np.int64)
    index[places] = np.arange(len(places))
    ranks, step = [number], 1
    while len(places) and ranks[-1].max() < len(places) - 1:
        rank = ranks[-1]
        ahead = np.minimum(places + step, size)
        known = index[ahead]
        ranks.append(_dense(rank << 32 | np.where(known >= 0, rank[known], len(places) + ahead)))
        step *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1], order[1:]
    prefix = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = (a >= 0) & (b >= 0) & (ranks[level][a] == ranks[level][b])
        move = np.where(same, 1 << level, 0)
        prefix += move
        a = np.where(same, index[np.minimum(places[a] + move, size)], a)
        b = np.where(same, index[np.minimum(places[b] + move, size)], b)
    return order, np.where(prefix > 0, prefix + PASSAGE - 1, 0)


def seeds(places: np.ndarray, order: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Rows (place, later place, common prefix) of neighbours close enough for a run of ``LEAST_ROUNDS``."""
    edges = np.argsort(-prefix, kind="stable")
    edges = edges[prefix[edges] > 0]
    sets = [[p] for p in places[order].tolist()]  # of the suffix class with this root
    root = list(range(len(sets)))
    found = []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    def near(left: int, right: int, shared: int) -> None:
        if (right - left) * (LEAST_ROUNDS - 1) <= shared:
            found.append((left, right, shared))

    for edge, shared in zip(edges.tolist(), prefix[edges].tolist()):
        a, b = top(edge), top(edge + 1)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        large, small = sets[a], sets[b]
        root[b], sets[b] = a, []
        at = [bisect_left(large, x) for x in small]
        for k, (x, i) in enumerate(zip(small, at)):
            if i and (k == 0 or small[k - 1] < large[i - 1]):
                near(large[i - 1], x, shared)
            if i < len(large) and (k + 1 == len(small) or small[k + 1] > large[i]):
                near(x, large[i], shared)
        if len(small) * 8 < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
    return np.array(found, np.int64).reshape(-1, 3)


def text_runs(code: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in texts given as word numbers, ordered by start and period.

    ``start`` counts from the first text; runs never reach into another text.
    """
    places, number = repeated_passages(code, offsets)
    left, right, shared = seeds(places, *sorted_suffixes(places, number, len(code))).T
    period, length = right - left, right - left + shared
    fresh = np.isin(left, offsets) | (code[left - 1] != code[right - 1])  # no word before belongs to the run
    fresh &= length >= LEAST_WORDS
    start, length, period = left[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) of every row.

    ``runs`` lists the stretches of at least ``LEAST_WORDS`` words that repeat
    their first ``period`` words ``LEAST_ROUNDS`` times or more, as (start,
    length, period) in words, by start and period.  ``collapsed`` is the text with each run
    cut to its first round, words joined by one space.  Null and empty texts
    have no runs and collapse to an empty text; repeated rows are looked at
    each time; an empty table gives no rows.
    """
    def run(batches):
        for batch in bounded(batches, "text", SLICE_BYTES):
            words = Words(batch["text"])
            start, length, period = text_runs(words.code.astype(np.int64), words.offsets)
            inside = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(inside, start + period, 1)
            np.add.at(inside, start + length, -1)
            kept = np.cumsum(inside)[:-1] == 0
            bounds = np.searchsorted(start, words.offsets)
            cut = np.add.reduceat(np.append(~kept, False), words.offsets[:-1]) * (np.diff(words.offsets) > 0)
            texts = []
            for text, gone, a, b in zip(batch["text"], cut.tolist(), words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
                parts = (text.as_py() or "").encode().split()
                texts.append(b" ".join(compress(parts, kept[a:b].tolist()) if gone else parts))
            first = np.repeat(words.offsets[:-1], np.diff(bounds))
            runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.record_batch([batch["id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                                   pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))
