"""Relaxed realignment only ever adds aligned mates to the default alignment."""

from pyspark.sql import functions as F

from dunlin.plans import jobs


def aligned_per_pair(records):
    return {
        (r["r1_file"], r["pair_id"]): r["n"]
        for r in records.groupBy("r1_file", "pair_id").agg(
            F.sum(F.when(F.col("flag").bitwiseAND(4) == 0, 1).otherwise(0)).alias("n")).collect()
    }


def test_relaxed_rounds_keep_or_improve_every_pair(spark, small_dir):
    relaxed = jobs.realign_unaligned_relaxed(spark, small_dir)
    rows = relaxed.select("r1_file", "pair_id", "mate", "round").collect()
    keys = {(r["r1_file"], r["pair_id"], r["mate"]) for r in rows}
    assert len(keys) == len(rows)
    assert {r["round"] for r in rows} <= {0, 1, 2}
    prepared, g = jobs._usable_prepared(spark, small_dir)
    from dunlin.plans import align as al

    default = al.records_of(al.align_prepared(prepared, g), g)
    before, after = aligned_per_pair(default), aligned_per_pair(relaxed)
    assert set(before) == set(after)
    assert all(after[k] >= before[k] for k in before)
