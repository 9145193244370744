"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest
from pyspark.sql.types import StructType

from deskflow import catalog
from deskflow.output_schemas import OUTPUT_COLUMNS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

QUERIES = catalog.queries()
SQL = catalog.reference_sql()
FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    if name == "odd":
        return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = _folder(folder)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    df = QUERIES[name](spark, path)
    assert_same_rows(df, SQL[name], path)


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in OUTPUT_COLUMNS))
def test_output_schema(spark, name):
    df = QUERIES[name](spark, data_dir("sf0.001"))
    want = StructType.fromDDL(OUTPUT_COLUMNS[name])
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == [(f.name, f.dataType.simpleString()) for f in want.fields]
