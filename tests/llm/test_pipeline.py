"""Every stage of the corpus pipeline on odd rows."""

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_docs, tmp_path):
    spark.createDataFrame([(4, 1), (8, 0)], "doc_id long, toxic int").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        path = str(tmp_path / name.replace(" ", "-"))
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "token ids":
            assert docs.columns == odd_docs.columns
    assert docs.where("NOT decodes_exactly").count() == 0
    assert docs.count() > 0


def test_stages_leave_clashing_columns_alone(spark, tmp_path):
    """Columns of the input may have any name, also those that the stages use themselves."""
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["digest", "kept_digest", "Keep_ID", "score", "key", "copies", "copy"]
    rows = [(i, t, None, "s", *names) for i, t in enumerate(["one text", "one  text", "another text here"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert [tuple(r[n] for n in names) for r in docs.select(names).distinct().collect()] == [tuple(names)]
    assert {r["doc_id"] for r in docs.collect()} == {0, 2}
