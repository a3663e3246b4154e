import corpus_pipeline



def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, small_dir).cache()
        last = name == corpus_pipeline.STAGES[-1][0]
        assert after.columns[: len(docs.columns)] == docs.columns and (last or after.schema == docs.schema)
        assert 0 < after.count() <= before.count()
        assert after.where("n_chars != char_length(text)").count() == 0
        before = after
    assert before.where("decoded != replace(text, '▁', ' ')").count() == 0


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
