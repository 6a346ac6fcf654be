"""All stages on a small corpus: each works on what its predecessor kept."""

import corpus_pipeline


def test_stages_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.columns == columns
        assert 0.5 * kept <= docs.count() <= kept
        kept = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_and_empty_tables(spark, tmp_path):
    # Made up for the test: missing values, a repeated row, a repeated id.
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (1, "other " + text[::-1], "en", None, None), (None, text + " end", None, None, None),
            (2, None, None, None, None), (3, "", "en", "a", 0)]
    for name, part in (("odd", rows), ("empty", [])):
        spark.createDataFrame(part, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
            str(tmp_path / name / "documents.parquet"))
    odd = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.doc_id for r in odd), key=str) == [1, 1]
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).collect() == []
