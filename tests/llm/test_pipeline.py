"""The corpus pipeline from end to end, on texts made up for the test."""

import random

import corpus_pipeline
from bazaarlens.plans.storage import new_run_folder, write_table


def test_pipeline_drops_copies_and_keeps_the_rest(spark):
    rng = random.Random(6)
    words = "river stone house green walk light paper music winter table".split()
    texts = [" ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(80)) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", None, "", "123 456"]
    folder = new_run_folder(spark, "pipeline-test")
    docs = [(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 3 > 0), 0) for k in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    # Of equal texts the later stays, of similar ones the earlier.
    assert {row["doc_id"] for row in docs.collect()} == {*range(1, 31)}

    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    assert got.count() > 0 and {row["doc_id"] for row in got.collect()} <= {*range(1, 31)}


def test_stages_keep_clean_rows_without_an_id_and_one_of_repeated_ones(spark):
    rng = random.Random(7)
    words = "river stone house green walk light paper music winter table".split()
    texts = [" ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(60)) for _ in range(12)]
    ids = [None, None, 2, 2, 3, 3, *range(6, 12)]  # one id of two different texts
    rows = [(k, text, "en", "web", None) for k, text in zip(ids, texts)]
    rows += [rows[0], rows[2], rows[2], (99, texts[6], None, None, None), (None, texts[7] + " end", "en", "web", 1)]
    folder = new_run_folder(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(k, 1, 0) for k in (2, 3, 6)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(rows, schema).repartition(4)
    for (name, stage), left in zip(corpus_pipeline.STAGES[:4], (17, 13, 12, 12)):
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name.replace(' ', '-')}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() >= left if name == "mixing" else docs.count() == left, name
    got = docs.select("text").distinct().collect()
    assert len(got) == 12 and sum(row["text"].removesuffix(" end") in texts for row in got) == 12


def test_stages_of_no_documents(spark):
    folder = new_run_folder(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0, name
