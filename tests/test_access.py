import os

from deskflow.plans import access
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


def test_approx_daily_visitors_within_five_percent(spark):
    for folder in (data_dir("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        got = {r["day"]: r["visitors"] for r in access.approx_daily_unique_visitors(spark, folder).collect()}
        exact = dict(duckdb_rows(access.EXACT_DAILY_UNIQUE_VISITORS_SQL, folder, ["day", "visitors"]))
        assert set(got) == set(exact)
        for day, n in exact.items():
            assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_mentions_ignores_case_and_accents(spark):
    import unicodedata

    from deskflow.functions.columns import mentions

    rows = [("Sin membresía activa",), (unicodedata.normalize("NFD", "MEMBRESÍA SUSPENDIDA"),),
            ("  membership not found  ",), ("qr ilegible",), (None,)]
    df = spark.createDataFrame(rows, "r string")
    got = [r[0] for r in df.select(mentions("r", "membresia", "membership")).collect()]
    assert got == [True, True, True, False, False]
