import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_does_its_work(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = given = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source)
        assert after.columns == given.columns and after.schema == given.schema
        docs = corpus_pipeline.staged(after, "pipeline-test")
    assert 0 < docs.count() < given.count()
    packed = corpus_pipeline.run(spark, source)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_duplicates_and_secrets_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    # The password is made up.
    rows = [(4, text), (2, text), (2, text), (None, text), (7, "password = hunter22 " + text[:90]), (8, None), (9, "one text"), (9, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [2, 7, 8, 9, 9]
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, kept, "").collect()}
    assert clean[7].text == "[REDACTED] " + text[:90] and clean[7].n_chars == len(clean[7].text)
    assert clean[8].text is None and clean[2].text == text


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "copy " * 50), (None, "copy " * 50), (None, "alone")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == ["alone", "copy " * 50]
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0
