"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.words import word_count
from dunlin.session import read_table

#: Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of all words.
TOTAL_SHARE = 1.5
#: No source is repeated more often than this on average.
MAX_RATE = 2.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  The mix's
    total is shared by weight; a source never gets more than ``max_rate``
    times its size, and what it can't take is shared again among the rest by
    weight.  With sources ordered by size for their weight, the capped ones
    come first, so running sums find the final share in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    up_to = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(max_rate))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole) * F.lit(total_share))
        .withColumn("cap_before", F.sum("cap").over(up_to) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.sum("weight").over(up_to) + F.col("weight"))
        .withColumn("share", (F.col("total") - F.col("cap_before")) / F.col("weight_left"))
    )
    # The first source that isn't full at the share left for it sets the share of all that follow.
    level = F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "place", "share"))).over(whole)["share"]
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def _uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) fixed by the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 11) / F.lit(float(2**53))


def plan_copies(
    docs: DataFrame, seed: int = 17, text: str = "text", source: str = "source", doc: str = "doc_id", **shares
) -> DataFrame:
    """How often the mix repeats each document.

    Returns all rows and columns of ``docs`` with ``size`` (words),
    ``source_size``, ``target`` and ``copies``: the whole part of the source's
    rate, and one more with the fraction as probability, decided by a hash of
    the id and the seed.  A null source is a source of its own, ordered last;
    a null text has size 0; a source without words has rate 0.  Rows that
    repeat an id share its decision.  An empty table gives an empty result.
    """
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    sized = docs.select(*[F.col(c).alias(n) for c, n in names.items()], word_count(F.col(text)).alias("size"))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(F.col(text))).alias("source_size"))
    targets = source_targets(sizes, **shares)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = _uniform(seed, F.col(names[doc])) < rate - F.floor(rate)
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": F.floor(rate) + extra.cast("long")}
    return sized.join(targets, sized[names[source]].eqNullSafe(targets["source"]), "left").select(
        *[F.col(n).alias(c) for c, n in names.items() if c not in added], *[x.alias(n) for n, x in added.items()]
    )


def emit_copies(planned: DataFrame) -> DataFrame:
    """One row for each copy the mix takes; ``copies`` gives way to ``copy``, counted from 1."""
    return planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")


def documents_mixed(spark, data_dir: str) -> DataFrame:
    """For each document, the words that a mix of all sources takes of it."""
    planned = plan_copies(read_table(spark, data_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
