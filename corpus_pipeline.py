"""Prepare a corpus of web documents for language-model training.

The stages run in order, each over all that the one before it kept: texts in
no known language go, lines that many sources share go, one document of each
group of near copies stays, documents that hold benchmark items go, and the
sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.cross_parsing import texts_in_no_language
from dunlin.llm.decontamination import find_items
from dunlin.llm.group_join import similar_documents
from dunlin.llm.line_spread import remove_shared_lines
from dunlin.llm.mixing import emit_copies, plan_copies
from dunlin.session import cut_lineage, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``; rows without an id stay."""
    gone = rejected.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def one_row_for_each_id(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest of the rows that share an id; rows without an id all stay."""
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    smallest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return cut_lineage(_without(docs, repeated).unionByName(smallest.select("row.*")))


def with_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with an id for each row that has none, and the greatest id from before, which all ids made here exceed."""
    greatest = docs.agg(F.max("doc_id")).first()[0] or 0
    unnamed = docs.where("doc_id is null")
    if unnamed.isEmpty():
        return docs, greatest
    named = cut_lineage(unnamed.withColumn("doc_id", F.lit(greatest + 1) + F.monotonically_increasing_id()))
    return docs.where("doc_id is not null").unionByName(named), greatest


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled ones show; null texts, texts without a letter and letter noise go."""
    return _without(docs, texts_in_no_language(docs))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten or more sources share; those with nothing else go."""
    cleaned = remove_shared_lines(docs).where("lines_removed = 0 or trim(text) <> ''").drop("lines_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if its id is repeated."""
    docs = one_row_for_each_id(docs)
    return _without(docs, similar_documents(docs).where("doc_id <> component_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, find_items(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each copy of a document that the training mix takes."""
    return emit_copies(plan_copies(docs))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", remove_boilerplate_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of a data folder.

    Rows without an id take part like all others, and come back without one.
    """
    docs, greatest = with_ids(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs.withColumn("doc_id", F.when(F.col("doc_id") <= greatest, F.col("doc_id")))
