import corpus_pipeline
from postalytics.runtime import materialize


def test_stages_keep_columns_and_drop_what_they_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert last.select("doc_id").distinct().count() == counts[3]


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    rows = [(5, "a b c d"), (2, "A b c d"), (2, "A b c d"), (None, "a b c d"), (None, "lone one"), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.different_documents(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([(2, "A b c d", "en"), (None, "lone one", "en"), (8, "", "en")], docs.schema).collect())
    )


def test_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
