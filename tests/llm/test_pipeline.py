import corpus_pipeline


def test_stages_only_remove_documents(spark, small_root):
    documents = docs = spark.read.parquet(f"{small_root}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_root)
        assert docs.columns == documents.columns
        docs = docs.checkpoint()
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, small_root).count() == before
