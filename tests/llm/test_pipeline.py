"""The corpus pipeline on a small corpus of stored documents."""

import corpus_pipeline


def test_each_stage_narrows_the_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, f"{data_dir}/sf0.001"))
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(ids) == len(set(ids)) and set(ids) <= before, name
        before = set(ids)
    encoded = corpus_pipeline.encode_pieces(spark, docs, "")
    assert {r.doc_id for r in encoded.where("restored").select("doc_id").collect()} == before and before


def test_near_duplicates_are_dropped_by_row(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, text), (2, "a text of its own with more than five words"), (2, "a text of its own with more than five words"), (None, text), (3, "")]
    table = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(r.text for r in kept) == ["", rows[2][1], text]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), "").count() == 0, name
