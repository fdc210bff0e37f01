"""Stages of the corpus pipeline. Texts without a language are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_in_no_known_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("text rlike '[a-z]'")
    draw = random.Random(3)
    noise = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(20)]
    made_up = spark.createDataFrame([(10**9 + i, text) for i, text in enumerate(noise)], "doc_id long, text string")
    foreign = docs.where("lang = 'fr' and length(text) > 500").withColumn("doc_id", F.col("doc_id") + 2 * 10**9)
    known = docs.where("lang <> 'fr'")
    unlabelled = made_up.unionByName(foreign.select("doc_id", "text"))
    kept = corpus_pipeline.keep_known_languages(spark, known.unionByName(unlabelled, allowMissingColumns=True), data_dir)
    assert kept.where("doc_id < 1000000000").count() == known.count()
    assert kept.where("doc_id between 1000000000 and 1999999999").count() == 0
    assert kept.where("doc_id >= 2000000000").count() < 0.1 * foreign.count()


def test_rows_with_repeated_or_no_ids_are_judged_too(spark, data_dir, invented):
    story, other = invented(100), invented(100)
    rows = [(1, story), (1, story), (2, other), (None, other), (None, "12 %"), (None, invented(100))]
    docs, greatest = corpus_pipeline.with_ids(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, data_dir).collect()
    assert greatest == 2 and len({r.doc_id for r in kept}) == len(kept) == 4
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})
    assert {r.doc_id: r.text for r in kept}[2] == other
