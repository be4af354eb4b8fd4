"""The stages one after another."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, odd, scratch_dir):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "1 as kept", "'x' as score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, odd)
        assert docs.columns == columns and 0 < docs.count() <= before
        assert docs.where("n_chars != length(text)").count() == 0


def test_run_writes_every_stage(spark, small, scratch_dir):
    packed = corpus_pipeline.run(spark, small, scratch_dir)
    assert packed.where("offset + length > 1024").count() == 0
    assert packed.select("doc_id").distinct().count() == spark.read.parquet(f"{scratch_dir}/4-private-data").count()
