"""Mix overlapping sources to target weights.

Documents are first summed by the set of sources they belong to (their
membership pattern).  A minimum-cost flow then sends word capacity from
patterns to source quotas: the first reading of a pattern is free, every
further one costs more, so documents repeat only where a quota needs it.  Last,
each pattern's share is turned into documents in a seeded order.

Only the sums per pattern reach the driver; their number depends on how
sources overlap, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.storage import keep

# Seeded order is cut into 2**12 slots.
SLOT_BITS = 12

def quotas(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float) -> dict:
    """Targets in proportion to ``weights`` that add up to ``total``, none above ``most`` times its source's size.

    What a full source can't take is shared again among the others by weight.
    """
    target, open_, left = {s: 0.0 for s in sizes}, {s for s in sizes if sizes[s] > 0 and weights[s] > 0}, float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else unit * weights[s]
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


def route(patterns: Mapping[tuple, int], targets: Mapping, repeats: int) -> dict:
    """Words to take of each pattern: minimum-cost flow from patterns to the quotas of their sources.

    A pattern is a tuple of sources; its documents can be read ``repeats``
    times and the n-th reading costs n - 1 per word.  Paths of least cost are
    filled one after the other (with edges back, so earlier choices can be
    undone) until every quota is met or nothing more can be sent.
    """
    start, end = ("start",), ("end",)
    room: dict = {}
    cost: dict = {}
    out: dict = {}

    def edge(a, b, capacity, price):
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            room[x, y], cost[x, y] = room.get((x, y), 0) + c, p
            out.setdefault(x, []).append(y)

    for k, (pattern, words) in enumerate(patterns.items()):
        for n in range(repeats):
            edge(start, ("read", k, n), words, n)
            edge(("read", k, n), ("pattern", k), words, 0)
        for source in pattern:
            edge(("pattern", k), ("source", source), words * repeats, 0)
    for source, target in targets.items():
        edge(("source", source), end, round(target), 0)
    while True:
        best, before, queue = {start: 0}, {}, [start]
        while queue:
            later = []
            for a in queue:
                for b in out.get(a, ()):
                    if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, 1 << 60):
                        best[b], before[b] = best[a] + cost[a, b], a
                        later.append(b)
            queue = later
        if end not in best:
            break
        path, b = [], end
        while b != start:
            path.append((before[b], b))
            b = before[b]
        sent = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= sent
            room[b, a] += sent
    return {pattern: sum(words - room[start, ("read", k, n)] for n in range(repeats))
            for k, (pattern, words) in enumerate(patterns.items())}


def mix_sources(docs: DataFrame, weigh, share: float = 1.5, most: int = 2, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", sources_col: str = "source") -> DataFrame:
    """Every row with size, source_size, target and taken words, for a mix of ``share`` times all words.

    ``sources_col`` is a source name or an array of them; null (or an empty
    array) is a source of its own.  ``weigh`` maps the list of sources, in
    order of code points with null last, to their weights.  Size is the number
    of words, 0 for null or empty texts.  ``taken`` is 0 or a multiple of the
    size up to ``most``: documents are read whole.  ``source_size`` and
    ``target`` are sums over the row's sources.  Repeated rows count each
    time; reruns with the same ``seed`` take the same documents.
    """
    names = F.col(sources_col) if docs.schema[sources_col].dataType.typeName() == "array" else F.array(sources_col)
    names = F.when(names.isNull() | (F.size(names) == 0), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_sort(F.array_distinct(names.cast("array<string>"))))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), names.alias("sources"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("rank"))
    sized = keep(sized.withColumn("slot", F.shiftrightunsigned("rank", 64 - SLOT_BITS).cast("int")))

    patterns = {tuple(r["sources"]): r["size"] for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    order = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in order}
    targets = quotas(sizes, dict(zip(order, weigh(order))), share * sum(patterns.values()), most)
    taken = route(patterns, targets, most)

    plan = docs.sparkSession.createDataFrame(
        [(list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)),
          min(taken[p] // n, most) if n else 0, taken[p] % n if n and taken[p] < most * n else 0)
         for p, n in patterns.items()],
        "sources array<string>, source_size long, target double, whole int, rest long")
    # The rest of a pattern goes to the documents first in seeded order. Sums per slot of
    # that order show in which slot it runs out; only the rows of that slot are then ranked.
    sums = sized.groupBy("sources", "slot").agg(F.sum("size").alias("slot_size"))
    upto = Window.partitionBy("sources").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("slot_size").over(upto), F.lit(0))).withColumnRenamed("sources", "_s")
    last = (sums.join(plan.withColumnRenamed("sources", "_p"), F.expr("_s <=> _p"))
            .where("before < rest and before + slot_size >= rest")
            .select("_s", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("before")).alias("open")))
    plan = plan.join(last, F.expr("sources <=> _s"), "left").drop("_s")
    # One row per membership pattern, all of which the driver has held already.
    rows = sized.join(F.broadcast(plan.withColumnRenamed("sources", "_s")), F.expr("sources <=> _s")).drop("_s")
    inside = rows.where("slot = last_slot")
    ranked = Window.partitionBy("sources").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("extra", (F.coalesce(F.sum("size").over(ranked), F.lit(0)) + F.col("size") / 2 <= F.col("open")).cast("int"))
    outside = rows.where("last_slot is null or slot <> last_slot").withColumn(
        "extra", F.coalesce((F.col("slot") < F.col("last_slot")).cast("int"), F.lit(0)))
    return outside.unionByName(inside).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("extra"))).alias("taken"))
