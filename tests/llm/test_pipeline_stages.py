"""The corpus pipeline's filtering stages on small made-up documents whose columns clash with those that the stages add."""

import corpus_pipeline


def test_stages_hand_on_the_documents_own_columns(spark, tmp_path):
    rows = [(i, ("end your vile life now. " if i % 4 == 0 else "the garden is green today. ") * 4, "en", "web", 100, f"s{i}", f"l{i}")
            for i in range(80)] + [(80, None, None, None, None, None, None), (81, "", "en", "web", 0, "s", "l")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    kept = {r.doc_id: tuple(r) for r in clean.collect()}
    assert set(range(80)) & set(kept) == {i for i in range(80) if i % 4}
    assert all(row == rows[i] for i, row in kept.items())
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert known.columns == docs.columns
    assert {r.doc_id: tuple(r) for r in known.collect()} == {i: rows[i] for i in range(80)}


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
