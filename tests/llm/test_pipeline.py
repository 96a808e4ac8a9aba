"""The corpus pipeline from documents to ids over the smallest test tables."""

import corpus_pipeline


def test_stages_keep_columns_and_every_result_follows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before, name
        docs, before = kept, kept.count()
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() == before
    assert ids.filter("n_tokens * 4 <> octet_length(token_ids)").count() == 0


def test_near_copies_from_80_percent_on_are_dropped(spark, data_root):
    words = [f"w{i}" for i in range(54)]
    changed = [*words[:27], "other", *words[28:]]  # 45 of 55 runs of five words are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, f"{data_root}/sf0.001")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_repeated_rows_and_rows_without_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("char_length(text) BETWEEN 800 AND 2000").limit(20)
    good = corpus_pipeline.drop_junk(spark, docs, folder).orderBy("doc_id").limit(1)
    odd = corpus_pipeline.stored(good.union(good).union(good).union(good.selectExpr(
        *[f"cast(NULL AS bigint) AS {c}" if c == "doc_id" else c for c in good.columns])), "odd")
    expected = {"quality rules": 3, "near duplicates": 1, "repeated passages": 3, "benchmark decontamination": 3, "encoding": 3}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() == expected[name], name
