from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.common import saved


def test_stages_take_odd_rows(spark, documents, odd_rows, tmp_path):
    docs = documents(odd_rows).select("doc_id", "text", "lang", "source", "n_chars")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 1, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, saved(stage(spark, rows, folder), "stage")
        assert rows.columns == docs.columns, name
    assert 0 < before.count() < len(odd_rows)
    assert rows.count() > 0 and rows.subtract(before).isEmpty()  # mixing repeats documents and makes up none
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_take_an_empty_table(spark, documents, tmp_path):
    docs = documents([]).select("doc_id", "text", "lang", "source", "n_chars")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_mixing_keeps_a_corpus_that_has_its_target_weights(spark, tmp_path):
    rows = [(i, "one two three", lang, "src", 13) for i, lang in enumerate(["en"] * 80 + ["de"] * 20 + ["fr"] * 20 + ["es"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.to_target_weights(spark, docs, str(tmp_path)).count() == len(rows)
    more = docs.union(docs.where("lang = 'de'").withColumn("doc_id", F.col("doc_id") + 1000))
    kept = {r.lang: r["count"] for r in corpus_pipeline.to_target_weights(spark, more, str(tmp_path)).groupBy("lang").count().collect()}
    assert kept == {"en": 91, "de": 23, "fr": 23, "es": 23}


def test_mixing_repeats_a_language_that_falls_short_of_its_target(spark, tmp_path):
    rows = [(i, "one two three", lang, "src", 13) for i, lang in enumerate(["en"] * 40 + ["de"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = corpus_pipeline.to_target_weights(spark, docs, str(tmp_path)).groupBy("lang")
    assert {r.lang: (r.n, r.ids) for r in taken.agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()} == {
        "en": (64, 40), "de": (16, 16)}
