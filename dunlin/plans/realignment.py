"""Reads of earlier alignment runs aligned anew, each mate compared with its recorded place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.ordinal import dense_ordinal
from dunlin.functions.text import normalize_bases, reverse_complement
from dunlin.operators import index as idx
from dunlin.operators import sam_records as sr
from dunlin.options import AlignOptions
from dunlin.plans import align as al
from dunlin.plans.run_files import REVERSE, UNALIGNED, has_bit, one_record_per_mate
from dunlin.session import cut_lineage


def recorded_pairs(sam_lines: DataFrame) -> DataFrame:
    """Pairs of each run with both mates recorded: ``run, pair_id, qname`` and the records ``r1`` and ``r2``.

    ``pair_id`` numbers a run's pairs in the order of a hash of their names.
    """
    mates = one_record_per_mate(sam_lines)
    fields = F.struct("file_name", "line_no", "flag", "rname", "pos", "seq", "qual")
    pairs = mates.groupBy("run", "qname").agg(F.max(F.when(F.col("mate") == 1, fields)).alias("r1"), F.max(F.when(F.col("mate") == 2, fields)).alias("r2"))
    both = pairs.where("r1 is not null and r2 is not null").withColumn("_at", F.pmod(F.xxhash64("qname"), F.lit(1 << 30)))
    return dense_ordinal(both, ["run"], [], "_at", ["qname"], name="pair_id").drop("_at")


def reads_of_pairs(pairs: DataFrame) -> DataFrame:
    """Recorded pairs as pairs prepared for alignment: reads turned back to how they were sequenced."""

    def read(record: str) -> F.Column:
        seq, qual = F.coalesce(f"{record}.seq", F.lit("")), F.coalesce(f"{record}.qual", F.lit(""))
        turned = has_bit(REVERSE, f"{record}.flag")
        bases = normalize_bases(seq)
        qual = F.rpad(qual, F.length(seq), "I")  # a record may hold bases without qualities
        return F.struct(F.col("qname"), F.when(turned, reverse_complement(bases)).otherwise(bases).alias("seq"), F.when(turned, F.reverse(qual)).otherwise(qual).alias("qual"))

    return pairs.select(F.col("run").alias("r1_file"), "pair_id", read("r1").alias("m1"), read("r2").alias("m2"))


def place(prefix: str, aligned: F.Column, rname: F.Column, pos: F.Column, flag: str) -> list[F.Column]:
    values = {"rname": rname, "pos": pos, "reverse": has_bit(REVERSE, flag)}
    return [F.when(aligned, value).alias(f"{prefix}_{name}") for name, value in values.items()]


def realign_runs(sam_lines: DataFrame, genome: idx.GenomeIndex, opts: AlignOptions = AlignOptions()) -> tuple[DataFrame, DataFrame]:
    """Align the pairs of earlier runs again: the comparison of every mate, and the new records.

    ``outcome`` is same, moved (both aligned, not alike), lost (aligned only
    before), gained (only now) or unaligned.  In the new records ``r1_file``
    is the run.
    """
    pairs = cut_lineage(recorded_pairs(sam_lines))
    run = al.align_prepared(reads_of_pairs(pairs), genome, opts)
    records = cut_lineage(al.records_of(run, genome, opts))
    before = pairs.select("run", "pair_id", "qname", F.inline(F.array(*[F.struct(F.lit(m).alias("mate"), F.col(f"r{m}").alias("r")) for m in (1, 2)])))
    was = ~has_bit(UNALIGNED, "r.flag")
    old = before.select("run", "pair_id", "qname", "mate", was.alias("was"), *place("old", was, F.col("r.rname"), F.col("r.pos"), "r.flag"))
    now = ~has_bit(UNALIGNED)
    new = records.select(F.col("r1_file").alias("run"), "pair_id", "mate", now.alias("now"), *place("new", now, F.col("rname"), F.col("pos"), "flag"), F.when(now, F.col("score")).alias("new_score"))
    alike = F.struct("old_rname", "old_pos", "old_reverse").eqNullSafe(F.struct("new_rname", "new_pos", "new_reverse"))
    outcome = F.when(F.col("was") & F.col("now"), F.when(alike, "same").otherwise("moved")).when(F.col("was"), "lost").when(F.col("now"), "gained").otherwise("unaligned")
    compared = old.join(new, ["run", "pair_id", "mate"]).select(
        "run", "qname", "mate", "old_rname", "old_pos", "old_reverse", "new_rname", "new_pos", "new_reverse", "new_score", outcome.alias("outcome")
    )
    return compared, records


def run_shard_lines(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of the new records, one shard a run in the layout of the earlier ones."""
    runs = records.select("r1_file").distinct()
    names = [r["r1_file"] for r in runs.collect()]  # runs are few: each is a folder of shards
    head = sr.sam_header(contigs).select(F.explode(F.lit(names).cast("array<string>")).alias("r1_file"), F.lit(0).alias("part"), F.col("line_no").alias("at"), "line")
    body = records.select("r1_file", F.lit(1).alias("part"), F.col("pair_id").alias("at"), "mate", sr.sam_text(records).alias("line"))
    numbered = dense_ordinal(head.unionByName(body, allowMissingColumns=True), ["r1_file"], ["part"], "at", ["mate"], name="_n")
    return numbered.select(F.format_string("out/%s/%s-00000.sam", "r1_file", "r1_file").alias("file_name"), F.col("_n").alias("line_no"), "line")
