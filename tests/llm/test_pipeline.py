"""The corpus pipeline over stored documents and over odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_each_stage_keeps_the_documents_columns(spark, odd_docs, empty_docs, small_tables):
    for docs in (odd_docs, empty_docs):
        for _, stage in pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small_tables)
            assert kept.columns == docs.columns
            ids = [row.doc_id for row in kept.collect()]
            assert len(ids) <= docs.count()


def test_texts_stay_when_no_language_is_known(spark, odd_docs, small_tables):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.known_language(spark, unlabelled, small_tables)
    want = [row.text for row in odd_docs.collect() if any(c.isalpha() for c in row.text or "")]
    assert sorted(row.text for row in kept.collect()) == sorted(want)


def test_whole_run(spark, small_tables):
    found = pipeline.run(spark, small_tables).collect()
    assert found and max(row.offset + row.length for row in found) <= pipeline.SEQUENCE_TOKENS


def test_short_texts_only(spark, small_tables):
    docs = spark.createDataFrame([(i, t, "en", "made up", 9) for i, t in enumerate(["a b c", "a b c", "", None, "one"])], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables)
    assert sorted(row.text for row in docs.collect()) == ["a b c", "one"]
    assert pipeline.packed(spark, docs, small_tables).count() == 2
