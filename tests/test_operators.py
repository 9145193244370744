"""Operators on small rows built here, including odd ones (nulls, ties, hot keys)."""

import datetime as dt
from decimal import Decimal

from deskflow.jobs.quality import duplicate_key_check
from deskflow.operators.sequencing import sequence_number
from deskflow.sources.schema import struct_of


def _empty(spark, name):
    return spark.createDataFrame([], struct_of(name))


def test_sequence_number_restarts_per_group_and_handles_a_hot_group(spark):
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, t bigint")
    out = sequence_number(df, ["t"], group=["g"], partitions=16).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.t, r.seq))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [s for _, s in pairs] == list(range(1, len(pairs) + 1)), g


def test_duplicate_keys_fold_case_accents_and_trailing_blanks(spark):
    # Made-up members for the test: three rows share one e-mail up to case, accent and blanks.
    members = spark.createDataFrame([
        (1, "N1", "Ana", "Ruiz", dt.date(1990, 1, 1), None, "josé@x.test", None, dt.date(2024, 1, 1), None,
         "Active", []),
        (2, "N2", "Bo", "Li", dt.date(1990, 1, 1), None, "JOSE@x.test  ", None, dt.date(2024, 1, 1), None,
         "Active", []),
        (3, "N3", "Cy", "Ng", dt.date(1990, 1, 1), None, "jose@x.test", None, dt.date(2024, 1, 1), None,
         "Active", []),
        (3, "N3", "Cy", "Ng", dt.date(1990, 1, 1), None, "jose@x.test", None, dt.date(2024, 1, 1), None,
         "Active", []),
    ], struct_of("members"))
    source = {name: _empty(spark, name) for name in ("companies", "spaces", "invoices", "plan_types")}
    source["members"] = members
    rows = [tuple(r) for r in duplicate_key_check(spark, source).collect()]
    assert rows == [("members", "email", "jose@x.test", 3)]


def test_next_in_order_matches_lead_with_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from deskflow.operators.sequencing import next_in_order

    rows = [("hot", i % 50, i, f"v{i}") for i in range(600)] + [("cold", i, 1000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, id bigint, v string")
    got = {r.id: (r.next_v, r.next_t) for r in next_in_order(df, "k", ["t", "id"], ["v", "t"], partitions=16).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.nv, r.nt) for r in df.select("id", F.lead("v").over(w).alias("nv"),
                                                   F.lead("t").over(w).alias("nt")).collect()}
    assert got == want
