"""Find credentials in texts: known shapes, and strings too random to be words.

Everything is built from Spark's own functions, so the scan stays in the JVM.

Known shapes are assignments to a name like ``password``, access key ids and
long hexadecimal strings.  Beyond these, every long unbroken string is measured
with a sliding window: the Shannon entropy of ``WINDOW`` characters, kept up to
date from the counts of the one character that leaves and the one that enters.
Each character class has its own threshold, as random hexadecimal digits vary
less than random letters and digits.  Strings that match the allow-list are
left alone; words like ``sample`` excuse only the part of a path that they stand
in, not a key behind it.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group whose length counts, least length
SHAPES = [("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
# A text without a match of these has no match of the shapes above; they are quicker to search for.
HINTS = [r"(?i)passw|secret|token|api_?key", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}"]

WINDOW = 20
# kind, strings of the class, bits per character that a window must reach
CLASSES = [
    ("random_hex", r"(?<![A-Za-z0-9+/_-])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![A-Za-z0-9+/_-])", 2.9),
    ("random_mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 3.7),
    ("random_letters", r"(?<![\p{L}0-9])[A-Za-z]{20,}+(?![\p{L}0-9])", 3.7),  # long compound words stay below
]
CLASS_HINT = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20}|(?<![\p{L}0-9])[A-Za-z]{20}"
# Groups repeat possessively (++): Java's matcher would else call itself once for each round and overflow on long strings.
# Identifiers that look random but open nothing: UUIDs, sample keys, digits alone, paths of plain words, words joined by capitals.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"[A-Za-z0-9]EXAMPLE(KEY)?$",
    r"^[0-9+/_-]+$",
    r"^/?(?:[A-Za-z]++[0-9]{0,4}+[/_-]++)++[A-Za-z]*+[0-9]{0,4}+$",
    r"^[A-Za-z]?[a-z]++(?:[A-Z][a-z]{2,}+|Of|To|In|By|On|At|Is|As|Or|If|No|Id)++$",
]
# Parts of a string, between separators, that are sample values.
ALLOWED_PART = r"(?i)(?<![A-Za-z0-9])[A-Za-z0-9]*(example|sample|placeholder|0123456789|abcdefgh)[A-Za-z0-9]*[+/_-]*"

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost matches that don't overlap, without those whose ``group`` is too short.

    What lies between the matches, in code points, gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.arrays_zip(found.alias("value"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
                         F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(m["part"]) >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(f"array<{SPAN}>").alias("spans"))

    return F.aggregate(sized, F.struct(F.lit(0).alias("at"), _none().alias("spans")), add, lambda done: done["spans"])


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With c copies of each character in a window of n, entropy is
    log2 n - sum(c log2 c) / n; only two terms of the sum change per step.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    term = lambda count: F.element_at(terms, (count + 1).cast("int"))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def lowest(chars: Column) -> Column:
        first = F.array_join(F.slice(chars, 1, window), "")
        begin = F.aggregate(F.array_distinct(F.slice(chars, 1, window)), F.lit(0.0), lambda s, c: s + term(count(first, c)))

        def slide(state: Column, at: Column) -> Column:
            leaving, entering = F.get(chars, at - 1), F.get(chars, at - 1 + window)
            rest = F.array_join(F.slice(chars, at + 1, F.lit(window - 1)), "")
            gone, come = count(rest, leaving), count(rest, entering)
            now = state["sum"] - term(gone + 1) + term(gone) + term(come + 1) - term(come)
            return F.struct(now.alias("sum"), F.least(state["low"], now).alias("low"))

        steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, F.struct(begin.alias("sum"), begin.alias("low")), slide,
                           lambda state: F.lit(math.log2(window)) - state["low"] / window)

    return _bound(F.split(value, ""), lowest)


def secret_spans(text: Column, allowed: list[str] | None = None) -> tuple[Column, Column]:
    """(spans of known shapes, spans of random strings outside them), each sorted; both empty for null texts."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*[
        F.when(text.rlike(hint), _matches(text, rank, *shape)).otherwise(_none())
        for rank, (shape, hint) in enumerate(zip(SHAPES, HINTS))])
    harmless = "|".join(f"(?:{p})" for p in (ALLOWED if allowed is None else allowed)) or "(?!)"

    def is_random(s: Column) -> Column:
        least = F.element_at(F.array(*[F.lit(bits) for _, _, bits in CLASSES]), s["rank"] - len(SHAPES) + 1)
        rest = F.regexp_replace(s["value"], ALLOWED_PART, "") if allowed is None else s["value"]
        return ~s["value"].rlike(harmless) & _bound(rest, lambda r: ~r.rlike(harmless) & (F.length(r) >= WINDOW) & (window_entropy(r) >= least))

    runs = F.when(text.rlike(CLASS_HINT), F.filter(F.concat(*[
        _matches(text, len(SHAPES) + rank, kind, pattern) for rank, (kind, pattern, _) in enumerate(CLASSES)]), is_random)
    ).otherwise(_none())
    return F.array_sort(base), F.array_sort(runs)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: list[str] | None = None) -> DataFrame:
    """Add ``known`` and ``random``: arrays of (start, rank, kind, end, value), for every row.

    ``random`` holds no span that lies within a known one, nor one found twice.
    Null and empty texts get empty arrays; other columns stay as they are, but
    for ones named ``known`` and ``random``, which are replaced.
    """
    known, runs = secret_spans(F.col(text_col), allowed)
    found = docs.withColumns({"known": known, "random": runs})
    inside = lambda s, k: (k["start"] <= s["start"]) & (k["end"] >= s["end"]) & (k["rank"] < s["rank"])
    return found.withColumn("random", F.when(F.size("random") > 0, F.filter("random", lambda s: ~F.exists(
        F.concat("known", "random"), lambda k: inside(s, k)))).otherwise(F.col("random")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    def cut(done: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= done["at"], F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), piece.otherwise(done["text"]).alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text))))).otherwise(text)
