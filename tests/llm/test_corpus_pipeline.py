"""The corpus pipeline on a small folder of tables and on an empty one."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_the_columns(spark, data_root, tmp_path, rows):
    root = f"{data_root}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    if rows is not None:
        docs = docs.limit(rows)
    columns = docs.columns
    before = docs.count()
    for name, apply in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        apply(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert docs.count() <= before
        before = docs.count()
    assert (before > 0) == (rows is None)
