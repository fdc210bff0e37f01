"""Removal of lines that many sites share.

A HyperLogLog sketch of the sites is merged for every line hash, which costs
one small state per line however often it occurs.  Sketch estimates settle
lines far from the threshold; lines near it get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.session import cut_lineage, read_table

SKETCH_LG_K = 12
#: Relative half-width of the band that is counted exactly: over six standard errors of a sketch with 2^12 registers.
NEAR = 0.1


def _line_hashes(text: Column) -> Column:
    """Hash of each line without its surrounding blanks; null for a blank line."""

    def of(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(text, "\n", -1), of)


def shared_lines(docs: DataFrame, min_sites: int, text: str = "text", site: str = "source", doc: str = "doc_id") -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites.

    Returns ``line_hash`` and ``keeper``, the smallest document id that holds
    the line.  A null site counts as one site of its own.  Null texts and
    blank lines have no part.
    """
    lines = docs.select(
        F.col(doc).alias("doc"),
        F.coalesce(F.concat(F.lit("s"), F.col(site).cast("string")), F.lit("")).alias("site"),
        F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line_hash"),
    ).where("line_hash is not null")
    spread = cut_lineage(
        lines.groupBy("line_hash")
        .agg(F.count("*").alias("n"), F.min("doc").alias("keeper"), F.hll_sketch_agg("site", SKETCH_LG_K).alias("sites"))
        .where(F.col("n") >= min_sites)
        .select("line_hash", "keeper", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites * (1 - NEAR) - 1)
    )
    sure = F.col("estimate") > min_sites * (1 + NEAR) + 1
    near = (
        lines.join(spread.where(~sure), "line_hash")
        .groupBy("line_hash", "site")
        .agg(F.min("keeper").alias("keeper"))
        .groupBy("line_hash")
        .agg(F.min("keeper").alias("keeper"), F.count("*").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    return spread.where(sure).select("line_hash", "keeper").unionByName(near.select("line_hash", "keeper"))


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source", doc: str = "doc_id"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    The document with the smallest id that holds such a line keeps it, so no
    line leaves the corpus altogether.  Every row stays, with all its columns,
    its cleaned text and ``lines_removed``; a document of shared lines only is
    left with an empty text.  Null texts stay null.  Lines equal but for
    surrounding blanks are the same line, and blank lines are never removed.
    Repeated rows are cleaned alike.  Rows with a null id never keep a shared
    line that a document with an id holds.
    """
    shared = cut_lineage(shared_lines(docs, min_sites, text, site, doc))
    drops = (
        docs.select(F.col(doc).alias("held_by"), F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line_hash"))
        .join(shared, "line_hash")
        .where(~F.col("held_by").eqNullSafe(F.col("keeper")))
        .groupBy("held_by")
        .agg(F.collect_set("line_hash").alias("drop"))
    )
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[F.col(c).alias(n) for c, n in names.items()])
    whole = F.col(names[text])
    lines = F.split(whole, "\n", -1)
    kept = F.filter(
        F.arrays_zip(lines.alias("line"), _line_hashes(whole).alias("hash")),
        lambda x: x["hash"].isNull() | ~F.array_contains(F.col("drop"), x["hash"]),
    )
    touched = F.col("drop").isNotNull() & whole.isNotNull()
    cleaned = F.when(touched, F.array_join(F.transform(kept, lambda x: x["line"]), "\n")).otherwise(whole)
    removed = F.when(touched, F.size(lines) - F.size(kept)).otherwise(0).cast("long")
    return rows.join(drops, rows[names[doc]].eqNullSafe(drops["held_by"]), "left").select(
        *[(cleaned if c == text else F.col(n)).alias(c) for c, n in names.items() if c != "lines_removed"],
        removed.alias("lines_removed"),
    )


def documents_without_shared_lines(spark, data_dir: str) -> DataFrame:
    """Every document with the lines removed that ten or more sources share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))
