"""Exact copies, periodic runs and collocations against plain computations, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from deskflow.llm import collocations, exact_copies, runs
from deskflow.llm.queries import run_report

DOCS = "doc_id long, text string, lang string, row long, first string, chunk string, words string"
EXTRA = (7, "x", "y", "z")  # columns whose names the operators use themselves


def frame(spark, rows, parts=3):
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], DOCS).repartition(parts)


# ---- exact copies ---------------------------------------------------------------------------------

@pytest.mark.parametrize("room, crowd", [(1 << 20, 1000), (299, 1000), (1 << 20, 2)])
def test_copies_are_equal_texts(spark, room, crowd):
    """Also with tables so small that texts are dealt again, and copies so many that they are dealt apart."""
    dice = random.Random(4)
    kinds = ["a b", "a  b", " a b", "a\x0b\n\tb", "ab", "", None, " ", " ", "long " * 3000, "long " * 3000 + "!"]
    rows = [(i, dice.choice(kinds), "en") for i in range(150)] + [(None, "a b", None), (None, "only", None), (3, "twice", None), (3, "twice", None)]
    rows += [(200 + i, "long " * 9000, None) for i in range(3)] * (room > 299)
    got = exact_copies.copy_groups(frame(spark, rows, 8), room=room, crowd=crowd).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    low = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    expected = [(i, low[k], len(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256: 1 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_texts_with_the_same_hash_stay_apart():
    class Same(bytes):
        def __hash__(self):
            return 1

    table = exact_copies.TextTable(room=3)
    assert [table.first(Same(t), i) for i, t in enumerate([b"aa", b"bb", b"aa", b"cc", b"bb"])] == [0, 1, 0, None, 1]


# ---- periodic runs --------------------------------------------------------------------------------

def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + q
                whole = words[start: i + q]
                if length >= max(6, 4 * q) and all(whole[r:] != whole[:-r] for r in range(1, q)):
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(dice, letters):
    words = []
    for _ in range(dice.randint(0, 5)):
        part = [dice.choice(letters) for _ in range(dice.randint(1, 6))]
        words += (part * 9)[: dice.randint(1, 40)] if dice.random() < 0.6 else part
    return words


def test_runs_of_many_texts_at_once():
    dice = random.Random(6)
    for _ in range(300):
        texts = [repetitive(dice, [0, 1, 2]) for _ in range(3)]
        offsets = np.cumsum([0, *map(len, texts)])
        got = list(zip(*(x.tolist() for x in runs.text_runs(np.array(sum(texts, []), np.int64), offsets))))
        assert got == [(s + o, n, q) for t, o in zip(texts, offsets.tolist()) for s, n, q in plain_runs(t)]


def test_run_report(spark):
    dice = random.Random(7)
    rows = [(i, dice.choice([" ", "  \n"]).join(repetitive(dice, ["é", "b", "c"])), None) for i in range(80)]
    rows += [(90, None, None), (91, "", None), (None, "x " * 50_000, None), (5, "a b " * 9, None), (5, "a b " * 9, None)]
    got = run_report(frame(spark, rows)).collect()
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        found = plain_runs(words) if len(words) < 50_000 else [(0, 50_000, 1)]
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        top = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        expected.append((i, len(found), *top, 1000 * top[1] // top[2] if found else None,
                         digest("".join("%d,%d,%d\n" % r for r in found)), digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got)
    assert run_report(frame(spark, [])).count() == 0


# ---- collocations ---------------------------------------------------------------------------------

@pytest.mark.parametrize("bits", [8, 18, 26, 30])
def test_keys_and_filters_lose_nothing(bits):
    dice = np.random.default_rng(bits)
    for n in (2, 3, 4):
        words = dice.integers(0, 1 << bits, (3000, n))
        words[1000:1500] = words[0]
        high, low = collocations.pack(words, bits)
        assert (collocations.unpack(high, low, n, bits) == words).all()
        keys = collocations.counted(high, low)
        counts = Counter(map(tuple, words.tolist()))
        assert dict(zip(map(tuple, collocations.unpack(*keys[:2], n, bits).tolist()), keys[2].tolist())) == counts
        part = int(keys[0][0]) >> 60
        own = keys[0] >> np.uint64(60) == part
        data = collocations.write_filter(*(k[own] for k in keys), 4, n * bits)
        assert all((a == b[own]).all() for a, b in zip(collocations.read_filter(data, part, 4, n * bits), keys))


def plain_collocations(rows, least, top):
    counts, words_of = {}, Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            seen = counts.setdefault(lang or "und", Counter())
            seen.update(tuple(words[a: a + k]) for k in range(1, 5) for a in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        known = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in known.items():
            inside = [b for q, b in known.items() if len(q) > len(p) and any(q[k: k + len(p)] == p for k in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, _, left, right = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words_of[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations(spark):
    dice = random.Random(8)
    words = ["New", "york", "ÉTÉ", "été", "a", "b c", "x\x00", "the", "of"]
    text = lambda: "".join(dice.choice(words) + dice.choice([" "] * 6 + ["  ", "\t", ", ", "\n", "\r", "? "]) for _ in range(dice.randint(0, 60)))
    rows = [(i, text() + " of the new York city" * (i % 3), dice.choice(["en", "de", None])) for i in range(120)]
    rows += [(1, None, "en"), (None, "", None), (2, "rare words only", "fr"), (3, "of the " * 3000, "en"), *rows[:5]]
    got = collocations.collocations(frame(spark, rows), least=10, top=25)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 25)
    assert collocations.collocations(frame(spark, [])).count() == 0
    assert collocations.collocations(frame(spark, rows[-8:-7])).count() == 0
