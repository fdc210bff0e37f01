"""Sharded outputs: SAM runs split into several valid SAM files, read pairs into FASTQ shards.

Records go to a shard by a hash of their key, so the split is stable for a
given input and needs no coordination.  Line numbers inside a shard come
from ``dense_ordinal``: only blocks of a bounded number of rows ever share a
task, however large a shard grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.ordinal import dense_ordinal


def shard_sam_run_lines(merged: DataFrame, n: int = 4) -> DataFrame:
    """Per run up to ``n`` shards, each the run's full header followed by its share of records.

    ``merged`` holds ``run, line_no, line`` as a merged run file (header
    first).  Every record lands in exactly one shard; a run without records
    still gets shard 0 with its header.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    is_hdr = F.col("line").startswith("@")
    header = merged.filter(is_hdr).select("run", F.col("line_no").alias("h_no"), "line")
    records = merged.filter(~is_hdr).withColumn("shard", F.pmod(F.xxhash64("run", "line_no"), F.lit(n)).cast("int"))
    h_count = header.groupBy("run").agg(F.count(F.lit(1)).alias("_h"))
    shards = records.select("run", "shard").distinct().unionByName(
        merged.select("run").distinct().withColumn("shard", F.lit(0))
    ).distinct()
    head = header.join(shards, "run").select(
        "run", "shard", F.col("h_no").alias("line_no"), "line"
    )
    head = dense_ordinal(head, ["run", "shard"], [], "line_no", name="_k").select(
        "run", "shard", F.col("_k").alias("line_no"), "line"
    )
    body = dense_ordinal(records, ["run", "shard"], [], "line_no", name="_k").join(h_count, "run", "left")
    body = body.select(
        "run", "shard", (F.coalesce("_h", F.lit(0)) + F.col("_k")).cast("long").alias("line_no"), "line"
    )
    return head.unionByName(body)


def stage_fastq_shards(pairs: DataFrame, n: int = 8, parts: int | None = None) -> DataFrame:
    """FASTQ lines of ``n`` shards, one file per shard and mate; record i spans lines 4i..4i+3 of both.

    ``pairs`` are positional pairs (``r1_file, pair_id, r1, r2`` with
    ``name, seq, plus, qual``); their lines are written unchanged.  ``parts`` is the
    number of parts they are numbered in, as in ``dense_ordinal``.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    keyed = pairs.withColumn("shard", F.pmod(F.xxhash64("r1_file", "pair_id"), F.lit(n)).cast("int"))
    numbered = dense_ordinal(keyed, ["shard"], ["r1_file"], "pair_id", name="rec", parts=parts)
    fields = ("name", "seq", "plus", "qual")
    return numbered.select(
        "shard",
        F.inline(F.array(*[
            F.struct(
                F.lit(m).alias("mate"),
                (F.col("rec") * 4 + k).cast("long").alias("line_no"),
                F.col(f"r{m}.{f}").alias("line"),
            )
            for m in (1, 2) for k, f in enumerate(fields)
        ])),
    )
