"""Quality scores of texts from word vectors and a small neural network.

Word vectors come from random indexing over the whole corpus: every word has a
fixed sparse random vector, and a word's meaning vector is the sum of the
random vectors of its neighbours.  A word also counts as its shape (capitals,
digits, signs), so that rare words say something too.  Words and shapes are
hashed to a fixed number of rows, which bounds the vectors at any corpus size.

A text is the mean of its words' vectors, and the mean change from word to
word, which shows repetition.  A two-layer network, fitted on a bounded sample
of labelled texts, turns this into a probability; a temperature fitted on texts
that the network did not learn from makes it honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.batches import bounded
from deskflow.llm.words import Words

ROWS = 1 << 14
DIMENSIONS = 32
REACH = 2
BATCH_BYTES = 4 << 20
# Words whose vectors are worked on together; about 50 MB.
SLICE_WORDS = 1 << 17


def random_vectors() -> np.ndarray:
    """Four values of 1 or -1 in each row, the rest 0."""
    dice = np.random.default_rng(11)
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    places = np.argsort(dice.random((ROWS, DIMENSIONS)), axis=1)[:, :4]
    np.put_along_axis(vectors, places, dice.choice([-1, 1], (ROWS, 4)).astype(np.float32), axis=1)
    return vectors


def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word, row of its shape, and the offsets of the texts."""
    words = Words(texts)
    shapes = words.distinct
    for letters, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, letters, sign)
    shapes = shapes.dictionary_encode()
    digest = xxhash.xxh32_intdigest
    shape = np.array([digest(s, 1) % ROWS for s in shapes.dictionary.to_pylist()], np.int64)
    word = (words.hashes() % np.uint64(ROWS)).astype(np.int64)
    code = words.code
    return word[code], shape[shapes.indices.to_numpy()][code] if len(code) else word[code], words.offsets


def context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Meaning vectors of all rows, from the neighbours of every word of every text."""
    def count(batches):
        table, total = random_vectors(), np.zeros((ROWS, DIMENSIONS))
        for batch in bounded(batches, "text", BATCH_BYTES):
            word, shape, offsets = _rows(batch["text"])
            if not len(word):
                continue
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            for start in range(0, len(word), SLICE_WORDS):
                low = max(0, start - REACH)  # neighbours beyond the slice count too
                seen, inside = slice(low, start + SLICE_WORDS + REACH), slice(start, start + SLICE_WORDS)
                own = table[word[seen]] + table[shape[seen]]
                near = np.zeros_like(own)
                for step in range(1, REACH + 1):
                    same = (text[seen][step:] == text[seen][:-step])[:, None]
                    near[step:] += own[:-step] * same
                    near[:-step] += own[step:] * same
                near = near[start - low: start - low + SLICE_WORDS]
                for d in range(DIMENSIONS):
                    total[:, d] += np.bincount(word[inside], near[:, d], ROWS) + np.bincount(shape[inside], near[:, d], ROWS)
        for part, block in enumerate(np.split(total, 16)):
            yield pa.RecordBatch.from_pylist([{"part": part, "sums": block.astype("<f4").tobytes()}])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, block in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(block, "<f4").astype(np.float64)
        for part, block in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "sums": block.astype("<f8").tobytes()}])

    partial = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "part long, sums binary")
    found = {r["part"]: r["sums"] for r in partial.repartition(16, "part").mapInArrow(add, "part long, sums binary").collect()}
    vectors = np.concatenate([np.frombuffer(found[k], "<f8") for k in range(16)]) if found else np.zeros(ROWS * DIMENSIONS)
    vectors = vectors.reshape(ROWS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean word vector, and mean change between neighbouring words; zeros without words."""
    word, shape, offsets = _rows(texts)
    counts = np.diff(offsets)
    out = np.zeros((len(counts), 2 * DIMENSIONS), np.float32)
    some = np.flatnonzero(counts)
    while len(some):  # whole texts, as many as fit a slice; a longer one alone
        start = offsets[some[0]]
        fit = max(1, int(np.searchsorted(offsets[some + 1], start + SLICE_WORDS, side="right")))
        now, some = some[:fit], some[fit:]
        inside, firsts, size = slice(start, offsets[now[-1] + 1]), offsets[now] - start, counts[now, None]
        own = vectors[word[inside]] + vectors[shape[inside]]
        out[now, :DIMENSIONS] = np.add.reduceat(own, firsts, axis=0) / size
        change = np.abs(np.diff(own, axis=0, prepend=own[:1]))
        change[firsts] = 0
        out[now, DIMENSIONS:] = np.add.reduceat(change, firsts, axis=0) / np.maximum(size - 1, 1)
    return out


@dataclass
class Network:
    """Two layers on standardised inputs, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one((x - self.mean) / self.scale) @ self.first)
        return _with_one(inner) @ self.second

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 5) -> Network:
    """Fit on four fifths of the rows and set the temperature on the others.

    Without both labels there is nothing to learn, and every text gets the share of 1s (or 0.5).
    """
    dice = np.random.default_rng(seed)
    width = x.shape[1]
    scale = x.std(axis=0) + 1e-3 if len(x) else np.ones(width)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(width), scale,
                  dice.normal(0, 1 / np.sqrt(width), (width + 1, hidden)), np.zeros(hidden + 1))
    if len(np.unique(y)) < 2:
        net.second[-1] = 0.0 if not len(y) else 4.0 if y[0] else -4.0
        return net
    order = dice.permutation(len(x))
    test, train = order[: len(x) // 5], order[len(x) // 5:]
    inputs = _with_one((x - net.mean) / net.scale)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)]
    step = 0
    for epoch in range(epochs):
        dice.shuffle(train)
        for at in range(0, len(train), 256):
            rows = train[at: at + 256]
            inner = np.tanh(inputs[rows] @ net.first)
            error = (1 / (1 + np.exp(-np.clip(_with_one(inner) @ net.second, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net.second[:-1]) * (1 - inner ** 2)
            step += 1
            for weights, slope, (mean, square) in zip((net.first, net.second), (inputs[rows].T @ back, _with_one(inner).T @ error), moments):
                slope = slope + 1e-4 * weights
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                weights -= rate * mean / (np.sqrt(square) + 1e-8)
    if len(test):
        raw, truth = net.raw(x[test]), y[test]
        loss = lambda t: np.mean(np.logaddexp(0, np.where(truth > 0, -raw, raw) / t))
        net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """All columns of ``docs`` with ``score``, the probability that the label is 1.

    The network learns from at most ``sample`` labelled documents, chosen by a
    hash of their ids; word vectors come from all texts.  Null labels are left
    out, and a document with several labels counts with its highest.  Null and
    empty texts are scored like any other, as a text without words.  A column
    named ``score`` in ``docs`` is replaced.
    """
    vectors = context_vectors(docs, text_col)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))

    def features(batches):
        for batch in bounded(batches, "text", BATCH_BYTES):
            rows = pooled(batch["text"], vectors).astype("<f4")
            yield pa.record_batch([batch["label"], pa.array([r.tobytes() for r in rows], pa.binary())], names=["label", "x"])

    # At most ``sample`` ids and as many short feature rows.
    known = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
             .select(F.col("_label").alias("label"), F.col(text_col).cast("string").alias("text"), F.col("_id").alias("id"))
             .dropDuplicates(["id"]).select("label", "text").mapInArrow(features, "label int, x binary").collect())
    known.sort(key=lambda r: (r["x"], r["label"]))  # the same network whatever order rows arrive in
    x = np.array([np.frombuffer(r["x"], "<f4") for r in known], np.float64).reshape(len(known), 2 * DIMENSIONS)
    network = fit_network(x, np.array([r["label"] for r in known], np.float64))

    kept = [c for c in docs.columns if c != "score"]

    def score(batches):
        for batch in bounded(batches, "_text", BATCH_BYTES):
            found = network.probability(pooled(batch["_text"], vectors))
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(found))

    fields = docs.select(*kept).schema.add("score", "double")
    return docs.select(*kept, F.col(text_col).cast("string").alias("_text")).mapInArrow(score, fields)
