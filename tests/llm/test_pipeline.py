import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 1), (2, 0), (5, 1), (None, 1), (8, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_and_empty_tables(spark, odd_docs, folder, name, stage):
    docs = odd_docs.withColumnsRenamed({"start": "score"}).selectExpr("*", "'x' as kept", "'y' as label")
    found = stage(spark, docs, folder)
    rows = found.collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    if name != "packing":
        assert found.columns == docs.columns
    assert stage(spark, docs.where("false"), folder).collect() == []
