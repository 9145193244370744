"""Phrases whose words belong together, from exact counts of all word sequences of a corpus.

Words that are frequent enough get numbers, and a sequence of up to four words is
their numbers packed into one key.  A key is permuted invertibly, so that keys
spread evenly, and split into a part, a quotient and the full remainder; since
nothing of it is lost, the counts are exact.  Each chunk of the corpus becomes one
sorted counting quotient filter per part: how many entries each quotient has, their
remainders, and their counters.  The filters of a part are then merged over all chunks.

A phrase's score compares its count with those of the two parts of its weakest cut.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import bounded
from deskflow.llm.storage import keep, keep_table
from deskflow.llm.words import scramble
from deskflow.operators.sequencing import sequence_number

LONGEST = 4  # words of a phrase
CHUNK_BYTES = 8 << 20
PART_ENTRIES = 1 << 21  # sequences of one length that a part holds, at most on average
_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


# ---- keys: word numbers packed, permuted and back ---------------------------------------------

def _half(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


def pack(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of word sequences (one per row, numbers below 2**``bits``, even), as the upper and lower 64 of 128 bits.

    The key fills the upper ``bits`` times words bits.  Four rounds of a Feistel
    network permute it.
    """
    n = words.shape[1]
    half = bits * n // 2
    left = right = np.zeros(len(words), np.uint64)
    for k in range(n):  # shift word by word through both halves
        for cut in (bits // 2, 0):
            left = _half(left << np.uint64(bits // 2) | right >> np.uint64(half - bits // 2), half)
            right = _half(right << np.uint64(bits // 2) | _half(words[:, k].astype(np.uint64) >> np.uint64(cut), bits // 2), half)
    for turn in range(1, 5):
        left, right = right, left ^ _half(scramble(right + np.uint64(turn)), half)
    up = np.uint64(64 - half)
    spill = right >> np.uint64(max(2 * half - 64, 0)) if 2 * half > 64 else right << np.uint64(64 - 2 * half)
    return left << up | spill, right << np.uint64(128 - 2 * half) if 2 * half > 64 else np.zeros_like(right)


def unpack(high: np.ndarray, low: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The word sequences of keys that ``pack`` made."""
    half = bits * n // 2
    left = high >> np.uint64(64 - half)
    if 2 * half > 64:
        right = _half(high << np.uint64(2 * half - 64) | low >> np.uint64(128 - 2 * half), half)
    else:
        right = _half(high >> np.uint64(64 - 2 * half), half)
    for turn in range(4, 0, -1):
        left, right = right ^ _half(scramble(left + np.uint64(turn)), half), left
    out = np.zeros((len(high), n), np.int64)
    for k in range(n - 1, -1, -1):
        for cut in (0, bits // 2):
            out[:, k] |= (_half(right, bits // 2) << np.uint64(cut)).astype(np.int64)
            right = right >> np.uint64(bits // 2) | _half(left, bits // 2) << np.uint64(half - bits // 2)
            left = left >> np.uint64(bits // 2)
    return out


# ---- counting quotient filters ------------------------------------------------------------------

def counted(high: np.ndarray, low: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs (or the sum of ``times``)."""
    order = np.argsort(high)
    h, l = high[order], low[order]
    if ((h[1:] == h[:-1]) & (l[1:] != l[:-1])).any():
        order = np.lexsort((low, high))
        h, l = high[order], low[order]
    new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (l[1:] != l[:-1]))) if len(h) else np.zeros(0, np.int64)
    if times is None:
        return h[new], l[new], np.diff(np.append(new, len(h)))
    return h[new], l[new], np.add.reduceat(times[order], new) if len(h) else times


def write_filter(high: np.ndarray, low: np.ndarray, times: np.ndarray, part_bits: int, key_bits: int) -> bytes:
    """Sorted keys that agree in their first ``part_bits`` as one filter.

    The next 8 bits are the quotient; only the number of entries of each is
    stored.  The remaining bits follow in full, then the counters.
    """
    shift, back = np.uint64(part_bits), np.uint64(64 - part_bits)
    keys = np.stack([high << shift | low >> back, low << shift], axis=1).astype(">u8").view(np.uint8).reshape(len(high), 16)
    width = max(-(-(key_bits - part_bits) // 8), 1)
    entries = np.bincount(keys[:, 0], minlength=256).astype("<u4")
    return entries.tobytes() + keys[:, 1:width].tobytes() + zstandard.compress(times.astype("<u8").tobytes(), 1)


def read_filter(data: bytes, part: int, part_bits: int, key_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(high, low, times) of the keys in a filter."""
    entries = np.frombuffer(data, "<u4", 256)
    n, width = int(entries.sum()), max(-(-(key_bits - part_bits) // 8), 1)
    keys = np.zeros((n, 16), np.uint8)
    keys[:, 0] = np.repeat(np.arange(256, dtype=np.uint8), entries)
    keys[:, 1:width] = np.frombuffer(data, np.uint8, n * (width - 1), 1024).reshape(n, width - 1)
    high, low = keys.view(">u8").astype(np.uint64).T
    shift, back = np.uint64(part_bits), np.uint64(64 - part_bits)
    times = np.frombuffer(zstandard.decompress(data[1024 + n * (width - 1):]), "<u8").astype(np.int64)
    return high >> shift | np.uint64(part << (64 - part_bits)), low >> shift | high << back, times


def chunk_filters(codes: np.ndarray, bits: int, part_bits: int) -> list[tuple[int, int, bytes]]:
    """(words, part, filter) of all sequences in a chunk; code 0 is a break or a rare word and no sequence spans it."""
    found = []
    gaps = np.concatenate([[0], np.cumsum(codes == 0)])
    for n in range(2, LONGEST + 1):
        starts = np.flatnonzero(gaps[n:] == gaps[:-n]) if len(codes) >= n else np.zeros(0, np.int64)
        high, low, times = counted(*pack(codes[starts[:, None] + np.arange(n)], bits))
        edges = np.searchsorted(high >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1))
        found += [(n, part, write_filter(high[a:b], low[a:b], times[a:b], part_bits, n * bits))
                  for part, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if b > a]
    return found


# ---- the corpus -----------------------------------------------------------------------------------

def _chunks(docs: DataFrame) -> DataFrame:
    """Texts of one language at a time as numbers of the chunk's words: (chunk, lang, words, times, codes).

    Code 0 stands for the breaks between pieces; word k of the list has code k + 1.
    """
    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, "text", CHUNK_BYTES):
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                data = "\n".join(t.as_py() or "" for t in texts).encode().lower().translate(_BREAKS).replace(b"\n", b" \n ")
                found = pc.split_pattern(pa.array([data], pa.binary()).cast(pa.string()), " ").flatten().dictionary_encode()
                listed = found.dictionary.to_numpy(zero_copy_only=False)
                place = np.arange(1, len(listed) + 1)
                place[listed == "\n"], place[listed == ""] = 0, -1
                codes = place[found.indices.to_numpy()]
                times = np.bincount(codes[codes > 0], minlength=len(listed) + 1)[1:]
                order = np.argsort(-times, kind="stable")  # common words get small numbers, which pack well
                order = order[times[order] > 0]
                number = np.zeros(len(listed) + 1, np.int64)
                number[order + 1] = np.arange(1, len(order) + 1)
                yield pa.record_batch([
                    pa.array([chunk]), pa.array([lang.as_py()]), pa.array([listed[order].tolist()], pa.list_(pa.string())),
                    pa.array([times[order]], pa.list_(pa.int64())),
                    pa.array([zstandard.compress(number[codes[codes >= 0]].astype("<u4").tobytes(), 1)], pa.binary())],
                    names=["chunk", "lang", "words", "times", "codes"])
                chunk += 1

    return docs.mapInArrow(run, "chunk long, lang string, words array<string>, times array<long>, codes binary")


def _counted_sequences(chunks: DataFrame, numbers: DataFrame, bits: int, part_bits: int, least: int) -> DataFrame:
    """(words, f): all sequences of two to four numbered words that occur ``least`` times or more."""
    def scan(stored: pa.Table, numbered: pa.Table) -> pa.Table:
        rows = []
        for codes in stored["codes"]:  # one, or none for a chunk without rows of its own
            known = np.zeros(int(pc.max(numbered["number"]).as_py() or 0) + 2, np.int64)
            known[numbered["number"].to_numpy() + 1] = numbered["id"].to_numpy()
            local = np.frombuffer(zstandard.decompress(codes.as_py()), "<u4").astype(np.int64)
            rows = chunk_filters(known[np.minimum(local, len(known) - 1)] * (local < len(known)), bits, part_bits)
        n, part, data = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(n, pa.int32()), pa.array(part, pa.int32()), pa.array(data, pa.binary())], names=["n", "part", "filter"])

    def merge(group: pa.Table) -> pa.Table:
        n, part = group["n"][0].as_py(), group["part"][0].as_py()
        read = [read_filter(f.as_py(), part, part_bits, n * bits) for f in group["filter"]]
        high, low, times = counted(*(np.concatenate(c) for c in zip(*read)))
        often = times >= least
        words = unpack(high[often], low[often], n, bits)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * n, pa.int32()), pa.array(words.ravel(), pa.int64()))
        return pa.table([lists, pa.array(times[often], pa.int64())], names=["words", "f"])

    filters = (chunks.select("chunk", "codes").groupBy("chunk").cogroup(numbers.groupBy("of"))
               .applyInArrow(scan, "n int, part int, filter binary"))
    return filters.groupBy("n", "part").applyInArrow(merge, "words array<long>, f long")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    A phrase is two to four words in a row, not across punctuation or line
    ends, that occur ``a`` >= ``least`` times.  Cut in two anywhere, its parts occur l
    and r times; the cut with the lowest score, 2,000,000 a / (l + r) rounded
    down, counts.  ``n`` is the number of words of the language.  Phrases inside
    a longer one that has ``covered`` percent of their count are left out.
    A-Z count as lower case.  Null and empty texts have no words, a null
    language is ``und``, repeated rows count each time, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    chunks = keep_table(_chunks(rows))
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "times")).alias("number", "w")).select(
        "chunk", "lang", "number", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    frequent = listed.groupBy("lang", "word").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    frequent = keep(sequence_number(frequent, ["lang", "word"], name="id"))
    totals = listed.groupBy("lang").agg(F.sum("times").alias("n"))
    count, tokens = frequent.count(), chunks.select(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0

    bits = max(count.bit_length() + 1 & ~1, 8)
    part_bits = max(math.ceil(math.log2(max(tokens, 1) / PART_ENTRIES)), 4)
    numbers = listed.join(frequent.select("lang", "word", "id"), ["lang", "word"]).select(F.col("chunk").alias("of"), "number", "id")
    phrases = keep(_counted_sequences(chunks, numbers, bits, part_bits, least))
    counts = phrases.union(frequent.select(F.array("id"), "f"))

    # Score: the weakest cut of each phrase.
    cuts = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = (cuts.join(counts.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("f").alias("r")), "right"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("words").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("words", "cut.*")

    # Phrases that mostly occur within a longer one.
    size = F.size("words")
    longer = phrases.where(size > 2).select("f", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = longer.select("f", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1), lambda k: F.slice("words", k, F.col("length")))).alias("words"))
    scored = (scored.join(inner.groupBy("words").agg(F.max("f").alias("within")), "words", "left")
              .where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))))

    spelt = (scored.select("words", F.posexplode("words").alias("at", "id")).join(frequent.select("id", "lang", "word"), "id")
             .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
             .select("words", "lang", F.array_join("w.word", " ").alias("phrase")))
    ranked = sequence_number(scored.join(spelt, "words"), [F.desc("score"), F.desc("a"), "phrase"], group=["lang"], name="rank")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
