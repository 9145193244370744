import pytest

from tests.conftest import data_dir

pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_keeps_the_columns_and_shrinks_or_mixes(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in pipeline.STAGES:
        docs = pipeline.keep_table(stage(spark, docs, folder))
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == pipeline.COLUMNS
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and docs.count() > 0
