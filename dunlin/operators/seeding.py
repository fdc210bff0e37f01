"""Seeding: cut reads into seeds, equi-join them to the genome index, vote per diagonal.

The seed join is the heart of alignment and the largest shuffle.  Seeds
above the frequency cap are anti-joined away first, so for every seed the
index side holds at most ``cap`` rows: a seed shared by a third of all reads
is a hot key only on the read side, which adaptive skew-join splitting
handles by cutting that partition and repeating the small index side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.text import reverse_complement
from dunlin.session import spread

SEED_KEYS = ("r1_file", "pair_id", "mate", "reverse", "offset")
MATE_KEYS = ("r1_file", "pair_id", "mate")


def seed_interval(length: F.Column) -> F.Column:
    """Distance between seeds of a read: max(1, floor(1 + 1.15 * sqrt(len)))."""
    return F.greatest(F.lit(1), F.floor(F.lit(1.0) + F.lit(1.15) * F.sqrt(length)).cast("int"))


def oriented(prepared: DataFrame) -> DataFrame:
    """Both orientations of every prepared mate: ``reverse`` false (as read) and true."""
    return prepared.select(
        *MATE_KEYS,
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("reverse"), F.col("seq").alias("oseq"), F.col("qual").alias("oqual")),
                F.struct(
                    F.lit(True).alias("reverse"),
                    reverse_complement(F.col("seq")).alias("oseq"),
                    F.reverse(F.col("qual")).alias("oqual"),
                ),
            )
        ),
    )


def extract_read_seeds(prepared: DataFrame, seed_len: int = 22) -> DataFrame:
    """Seeds at offsets 0, s, 2s, ... of each orientation; seeds holding N are left out."""
    o = oriented(prepared).select(*MATE_KEYS, "reverse", "oseq")
    n = F.length("oseq")
    offsets = F.when(n >= seed_len, F.sequence(F.lit(0), n - seed_len, seed_interval(n))).otherwise(
        F.array().cast("array<int>")
    )
    seeds = o.select(*MATE_KEYS, "reverse", "oseq", F.explode(offsets).alias("offset"))
    seeds = seeds.select(*SEED_KEYS, F.col("oseq").substr(F.col("offset") + 1, F.lit(seed_len)).alias("seed"))
    return seeds.filter(F.instr("seed", "N") == 0)


def seed_code(seed: F.Column) -> F.Column:
    """A seed of A, C, G, T packed two bits per base into a bigint (up to 32 bases).

    Joins, counts and shuffles then key on eight bytes instead of a string.
    """
    return F.conv(F.translate(seed, "ACGT", "0123"), 4, 10).cast("long")


def lookup_index(seed_index: DataFrame, cap: int | None) -> DataFrame:
    """Index rows usable for lookup, keyed by ``code``: seeds at no more than ``cap`` positions (all when None)."""
    if "occurrences" in seed_index.columns:
        # A saved index carries codes and counts: the cap is a filter.
        kept = seed_index if cap is None else seed_index.filter(F.col("occurrences") <= cap)
        return kept.select("code", "contig_id", "start")
    coded = seed_index.select(seed_code(F.col("seed")).alias("code"), "contig_id", "start")
    if cap is None:
        return coded
    frequent = coded.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > cap)
    return coded.join(frequent.select("code"), "code", "left_anti")


def _coded(index: DataFrame) -> DataFrame:
    if "code" in index.columns:
        return index.select("code", "contig_id", "start")
    return index.select(seed_code(F.col("seed")).alias("code"), "contig_id", "start")


def match_seeds_exact(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Every (read seed, genome position) with equal seed; ``index`` may be a coded lookup table."""
    keyed = seeds.withColumn("code", seed_code(F.col("seed")))
    # Spark takes seeds for no larger than the reads they are cut from, and would
    # gather those of many reads on the driver to broadcast them.
    return keyed.hint("merge").join(_coded(index), "code").select(*SEED_KEYS, "contig_id", "start")


def near_codes(codes: DataFrame, seed_len: int = 22) -> DataFrame:
    """Each ``code`` with itself and the codes of all seeds one base apart as ``near``, and their ``mismatches``.

    A base takes two bits, so the other three bases at a place are the code
    with these bits flipped in one of three ways.
    """
    flips = [0] + [x << (2 * i) for i in range(seed_len) for x in (1, 2, 3)]
    flip = F.explode(F.lit(flips).cast("array<bigint>")).alias("_flip")
    return codes.select("code", flip).select("code", F.col("code").bitwiseXOR(F.col("_flip")).alias("near"), (F.col("_flip") != 0).cast("int").alias("mismatches"))


def match_seeds_one_mismatch(seeds: DataFrame, index: DataFrame, mismatches: int = 1, seed_len: int = 22) -> DataFrame:
    """Genome positions whose seed equals a read seed or differs from it in one base.

    Reads share many seeds, so neighbours are made and looked up once for each
    distinct seed; only those found are joined back to the reads.  Both joins sort:
    Spark does not see how many neighbours a seed has, and would broadcast them all.
    """
    if mismatches not in (0, 1):
        raise ValueError("seed mismatches must be 0 or 1")
    if mismatches == 0:
        return match_seeds_exact(seeds, index).withColumn("mismatches", F.lit(0))
    keyed = seeds.select(*SEED_KEYS, seed_code(F.col("seed")).alias("code"))
    near = near_codes(spread(keyed.select("code").distinct(), "code"), seed_len)
    found = near.hint("merge").join(_coded(index).withColumnRenamed("code", "near"), "near").drop("near")
    return keyed.hint("merge").join(found, "code").select(*SEED_KEYS, "contig_id", "start", "mismatches")


def select_seed_candidates(matches: DataFrame, effort: int | None = 15) -> DataFrame:
    """Vote per (mate, strand, contig, diagonal) and keep each mate's ``effort`` best groups."""
    votes = matches.groupBy(*MATE_KEYS, "reverse", "contig_id", (F.col("start") - F.col("offset")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    w = Window.partitionBy(*MATE_KEYS).orderBy(
        F.col("votes").desc(), F.col("contig_id"), F.col("diagonal"), F.col("reverse")
    )
    ranked = votes.withColumn("rank", F.row_number().over(w))
    if effort is not None:
        ranked = ranked.filter(F.col("rank") <= effort)
    return ranked.select(*MATE_KEYS, "reverse", "contig_id", "diagonal", "votes", "rank")
