"""Score texts with a probabilistic suffix tree over their words.

The model predicts each word, and the end of the text, from the words before it.
A context of up to ``CONTEXT`` words is a state of the tree when it occurs at
least ``LEAST`` times in the training texts and its next-word distribution
diverges from that of the context one word shorter.  Distributions are smoothed
towards the shorter context's; the shortest is a plain word model with add-one
smoothing.  A text's score is the sum of the log10 probabilities that the longest
state before each word gives it.  ``LEAST`` doesn't depend on the corpus, so the
tree grows with it.

The tree is never in one place.  Texts are stored in chunks, as files on shared
storage.  Each chunk lists its distinct runs of words as sorted hashes, cut into
parts of the hash range; each part adds up the counts of all chunks and answers
each chunk with the totals of its own runs.  Divergences are summed the same way.
A run has one entry per chunk, however common it is, so parts stay even.

Single words are told apart by 64-bit hashes.  Longer runs have as many bits as
the corpus needs for about one in ``2 ** SPARE_BITS`` to share its hash with another.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import bounded, spread, whole_groups
from deskflow.llm.storage import keep_table, open_store, replaced_file, shared_folder
from deskflow.llm.words import Words, scramble

CONTEXT = 3
LEAST = 2
DIVERGENCE = 0.01  # nats
WEIGHTS = (1000.0, 30.0, 2.0)  # how many observations the shorter context counts for, by length
SPARE_BITS = 12
CHUNK_BYTES = 8 << 20
PART_WORDS = 2 << 20

PLACE = "chunk long, step int, length int, part int, data binary"
LISTS = PLACE + ", counts binary"  # sorted runs and their numbers in a chunk
ANSWERS = PLACE + ", total long, known long"  # what all chunks together hold of them


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first the lowest byte of all, then the next."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _unpacked(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    values = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, fields)], schema=fields)


def _write_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Store texts as numbers of their chunk's words; returns (chunk, file, tokens)."""
    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, "text", CHUNK_BYTES):
            words = Words(batch["text"], lower=True)
            order = np.argsort(-np.bincount(words.code, minlength=len(words.distinct)), kind="stable")
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order))  # common words get small numbers, which pack well
            parts = io.BytesIO()
            np.savez(parts, hashes=words.hashes()[order], sizes=np.diff(words.offsets),
                     codes=np.frombuffer(_packed(number[words.code]), np.uint8),
                     ids=batch["doc_id"].fill_null(0).to_numpy(), no_id=batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
                     held_out=batch["held_out"].to_numpy(zero_copy_only=False))
            file = f"{folder}/{chunk}-{uuid.uuid4().hex[:12]}"  # a task that runs again leaves its own files
            with replaced_file(file) as out:
                out.write(zstandard.compress(parts.getvalue(), 1))
            yield pa.record_batch([pa.array([chunk]), pa.array([file]), pa.array([len(words.code) + batch.num_rows])],
                                  names=["chunk", "file", "tokens"])
            chunk += 1

    return keep_table(docs.mapInArrow(run, "chunk long, file string, tokens long"))


class Chunk:
    """A stored chunk: all its texts in a row, each between a start and an end, which share a sign."""

    def __init__(self, file: str):
        store, name = open_store(file)
        with store.open_input_stream(name, compression=None) as f:
            held = np.load(io.BytesIO(zstandard.decompress(f.read())))
        self.ids = pa.array(held["ids"], mask=held["no_id"])
        self.held_out = held["held_out"]
        self.sizes = held["sizes"] + 2
        self.starts = spread(self.sizes)
        self.place = np.arange(self.starts[-1]) - np.repeat(self.starts[:-1], self.sizes)
        inner = self.place > 0
        inner[self.starts[1:] - 1] = False
        sign = scramble(np.array([10], np.uint64))[0]
        self.words = np.full(len(inner), sign, np.uint64)
        self.words[inner] = held["hashes"][_unpacked(held["codes"].tobytes(), np.uint32)]
        self.learnt = np.repeat(~self.held_out, self.sizes) & (self.place > 0)

    def runs(self, bits: int):
        """Of each length: the distinct runs as sorted hashes, and which of them ends at each place (-1: none)."""
        run = self.words
        for length in range(1, CONTEXT + 2):
            if length > 1:
                run = scramble(np.roll(run, 1) * np.uint64(0x9E3779B97F4A7C15) + self.words)
            whole = self.place >= length - 1
            values, which = np.unique(run[whole] >> np.uint64(64 - _width(length, bits)), return_inverse=True)
            index = np.full(len(run), -1, np.int32)
            index[whole] = which
            yield length, values, index


def _width(length: int, bits: int) -> int:
    return 64 if length == 1 else bits


def _by_part(chunk: int, step: int, length: int, values: np.ndarray, counts: np.ndarray, width: int, parts: int):
    """Cut a sorted list at the parts' borders."""
    borders = np.array([(p << width) // parts for p in range(1, parts)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(values, borders), [len(values)]])
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        a, b = cuts[part], cuts[part + 1]
        yield chunk, step, length, part, _packed(np.diff(values[a:b], prepend=np.uint64(0))), _packed(counts[a:b])


def _summed(lists: DataFrame, tasks: int, kind, answer) -> DataFrame:
    """Add up equal entries of all chunks' lists; each list is answered with ``answer(totals)`` of its entries.

    One answer of each part of single words also says how many words were counted, and how many different ones.
    """
    def run(batches):
        for batch, number in whole_groups(batches, ["length", "part"], rows=1):
            edges = np.append(np.flatnonzero(np.diff(number, prepend=-1)), batch.num_rows)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                group = batch.slice(a, b - a)
                values = [np.cumsum(_unpacked(d, np.uint64), dtype=np.uint64) for d in group["data"].to_pylist()]
                counts = np.concatenate([_unpacked(c, kind) for c in group["counts"].to_pylist()])
                known, which = np.unique(np.concatenate(values), return_inverse=True)
                totals = np.bincount(which, weights=counts, minlength=len(known))
                ends = spread(np.array([len(v) for v in values]))
                length, part = group["length"][0].as_py(), group["part"][0].as_py()
                rows = [(chunk, step, length, part, answer(totals[which[i:j]]), 0, 0) for chunk, step, i, j in
                        zip(group["chunk"].to_pylist(), group["step"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist())]
                if length == 1:
                    rows[0] = (*rows[0][:5], int(totals.sum()), int((totals > 0).sum()))
                yield _rows(rows, ANSWERS)

    return keep_table(lists.repartition(tasks, "length", "part").sortWithinPartitions("length", "part", "chunk").mapInArrow(run, ANSWERS))


def _with_answers(answers: DataFrame, tasks: int, use, schema: str) -> DataFrame:
    """Call ``use(chunk number, file, answers)`` for each chunk; answers are lists of data by (step, length)."""
    def run(batches):
        for batch, number in whole_groups(batches, ["chunk"], rows=1):
            edges = np.append(np.flatnonzero(np.diff(number, prepend=-1)), batch.num_rows)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                told: dict[tuple, list] = {}
                group = batch.slice(a, b - a)
                for step, length, data in zip(*(group[c].to_pylist() for c in ("step", "length", "data"))):
                    told.setdefault((step, length), []).append(data)
                yield use(group["chunk"][0].as_py(), told[0, 0][0].decode(), told)

    return (answers.select("chunk", "step", "length", "part", "data").repartition(tasks, "chunk")
            .sortWithinPartitions("chunk", "step", "length", "part").mapInArrow(run, schema))


def _chances(chunk: Chunk, told: dict, bits: int, root: int, weights: tuple):
    """Of each context length from 0: log probability of every place, the context before it, its count, and all such contexts.

    A place whose context is too rare, or would reach beyond the text, has context -1
    and the probability that the shorter context gives.
    """
    chance = before = times = contexts = None
    for length, values, index in chunk.runs(bits):
        totals = np.concatenate([_unpacked(d, np.int64) for d in told[1, length]]) if (1, length) in told else np.zeros(0, np.int64)
        seen = np.where(index >= 0, totals[index], 0) if len(totals) else np.zeros(len(index), np.int64)
        if length == 1:
            chance = (seen + 1) / root
            yield np.log(chance), None, seen, None
        else:
            context = np.roll(before, 1)
            b = np.roll(times, 1)
            context[(index < 0) | (b < LEAST)] = -1
            weight = weights[length - 2]
            chance = np.where(context >= 0, (seen + weight * chance) / (b + weight), chance)
            yield np.log(chance), context, b, contexts
        before, times, contexts = index, seen, values


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", part_words: int = PART_WORDS,
                weights: tuple = WEIGHTS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Both models learn from the rows where ``held_out`` isn't true.  Tokens are
    words, A-Z in lower case, and one end per text; ``n_known`` of them occur in
    training texts.  ``base_score`` is the word model's log10 probability,
    ``score`` the suffix tree's.  Null and empty texts are just their end.
    Repeated rows count and are scored each time.  ``part_words`` is about how many
    runs of each length one part of the tree holds.  ``weights`` says, for contexts of
    1, 2, ... words, how many observations the next shorter context counts for.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = _write_chunks(rows, shared_folder(docs.sparkSession, "texts"))
    size, tasks = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.greatest(F.count(F.lit(1)), F.lit(1))).first()
    bits = min(64, size.bit_length() + SPARE_BITS)
    parts = 1 + size // part_words

    def list_runs(batches):
        for batch in batches:
            for number, file in zip(batch["chunk"].to_pylist(), batch["file"].to_pylist()):
                chunk = Chunk(file)
                for length, values, index in chunk.runs(bits):
                    counts = np.bincount(index[chunk.learnt & (index >= 0)], minlength=len(values))
                    yield _rows(list(_by_part(number, 1, length, values, counts, _width(length, bits), parts)), LISTS)

    totals = _summed(chunks.repartition(tasks, "chunk").mapInArrow(list_runs, LISTS), parts, np.int64,
                     lambda t: _packed(t.astype(np.int64)))
    tokens, distinct = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "known"))).first()
    root = tokens + distinct + 1
    files = chunks.select("chunk", F.lit(0).alias("step"), F.lit(0).alias("length"), F.lit(0).alias("part"),
                          F.col("file").cast("binary").alias("data"), F.lit(0).alias("total"), F.lit(0).alias("known"))

    def diverge(number, file, told):
        """Each context's share of its divergence from the shorter one, over this chunk's training texts."""
        chunk, out = Chunk(file), []
        shorter = None
        for length, (log, context, times, values) in enumerate(_chances(chunk, told, bits, root, weights)):
            if length:
                at = np.flatnonzero((context >= 0) & chunk.learnt)
                gain = np.bincount(context[at], weights=(log[at] - shorter[at]) / times[at], minlength=len(values))
                asked = np.zeros(len(values), bool)
                asked[context[context >= 0]] = True
                out += _by_part(number, 2, length, values[asked], gain[asked].astype(np.float32), _width(length, bits), parts)
            shorter = log
        return _rows(out, LISTS)

    states = _summed(_with_answers(files.union(totals), tasks, diverge, LISTS), parts, np.float32,
                     lambda t: (t >= DIVERGENCE).astype(np.uint8).tobytes())

    def score(number, file, told):
        chunk = Chunk(file)
        best = None
        for length, (log, context, times, _) in enumerate(_chances(chunk, told, bits, root, weights)):
            if not length:
                base, known, best = log, times > 0, log
            elif (2, length) in told:
                state = np.zeros(int(context.max()) + 1, bool)
                state[np.unique(context[context >= 0])] = np.frombuffer(b"".join(told[2, length]), np.uint8) > 0
                best = np.where((context >= 0) & state[context], log, best)
        sums = lambda each: np.add.reduceat(np.where(chunk.place > 0, each, 0), chunk.starts[:-1])
        return pa.record_batch([
            chunk.ids, pa.array(chunk.held_out), pa.array(chunk.sizes - 1), pa.array(sums(known.astype(np.int64))),
            pa.array(np.full(len(chunk.sizes), tokens)), pa.array(sums(base) / np.log(10)), pa.array(sums(best) / np.log(10)),
        ], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _with_answers(files.union(totals).union(states), tasks, score,
                         "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
