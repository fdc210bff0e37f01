"""Pairing mate files by record position and splitting pairs into mates.

Mates are joined on ``(file, record_no)``, never on read name: record ``n``
of the ``_R1_`` file pairs with record ``n`` of its ``_R2_`` partner.  The
join key is fine-grained, so a sample holding a large share of the reads
spreads evenly over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.text import read_qname, replace_first
from dunlin.sources.fastq import RECORD_FIELDS

PAIR_COLUMNS = ("r1_file", "pair_id", "r1", "r2")


def _record_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + f).alias(f) for f in RECORD_FIELDS])


def pair_mates_by_position(valid_records: DataFrame) -> DataFrame:
    """Join valid records of each ``_R1_`` file with the same record number of its partner.

    Records valid in one file only are left out and pair ids keep the
    record number, so a lost record mispairs all later ones, as the
    positional FASTQ convention implies.
    """
    r1 = valid_records.filter(F.instr("file_name", "_R1_") > 0).select(
        F.col("file_name").alias("r1_file"),
        replace_first(F.col("file_name"), "_R1_", "_R2_").alias("r2_file"),
        F.col("record_no").alias("pair_id"),
        _record_struct().alias("r1"),
    )
    r2 = valid_records.select(
        F.col("file_name").alias("r2_file"),
        F.col("record_no").alias("pair_id"),
        _record_struct().alias("r2"),
    )
    return r1.join(r2, ["r2_file", "pair_id"], "inner").select(*PAIR_COLUMNS)


def file_pair_balance(records: DataFrame, integrity: DataFrame) -> DataFrame:
    """Per mate-1 file: complete-record counts of both files and whether they agree.

    A file pair is balanced when both files hold the same set of record
    numbers among complete four-line groups and neither has trailing lines.
    """
    complete = records.filter(
        F.col("name").isNotNull() & F.col("seq").isNotNull() & F.col("plus").isNotNull() & F.col("qual").isNotNull()
    ).select("file_name", "record_no")
    c1 = complete.filter(F.instr("file_name", "_R1_") > 0).select(
        F.col("file_name").alias("r1_file"),
        replace_first(F.col("file_name"), "_R1_", "_R2_").alias("r2_file"),
        "record_no",
        F.lit(1).alias("in1"),
    )
    c2 = complete.select(F.col("file_name").alias("r2_file"), "record_no", F.lit(1).alias("in2"))
    lanes = (
        integrity.filter(F.col("mate") == 1)
        .select(F.col("file_name").alias("r1_file"), F.col("partner").alias("r2_file"))
    )
    both = c1.join(c2, ["r2_file", "record_no"], "full").join(
        lanes.select("r2_file", F.col("r1_file").alias("lane")), "r2_file", "inner"
    )
    counts = both.groupBy("lane").agg(
        F.count("in1").alias("r1_records"),
        F.count("in2").alias("r2_records"),
        F.count(F.when(F.col("in1").isNull() | F.col("in2").isNull(), 1)).alias("unmatched"),
    ).withColumnRenamed("lane", "r1_file")
    trailing = integrity.select("file_name", "trailing_lines")
    t1 = trailing.select(F.col("file_name").alias("r1_file"), F.col("trailing_lines").alias("r1_trailing"))
    t2 = trailing.select(F.col("file_name").alias("r2_file"), F.col("trailing_lines").alias("r2_trailing"))
    return (
        lanes.join(counts, "r1_file", "left")
        .join(t1, "r1_file", "left")
        .join(t2, "r2_file", "left")
        .select(
            "r1_file",
            "r2_file",
            F.coalesce("r1_records", F.lit(0)).alias("r1_records"),
            F.coalesce("r2_records", F.lit(0)).alias("r2_records"),
            (
                F.col("r2_trailing").isNotNull()
                & (F.coalesce("unmatched", F.lit(0)) == 0)
                & (F.col("r1_trailing") == 0)
                & (F.col("r2_trailing") == 0)
            ).alias("balanced"),
        )
    )


def pair_mates_strict(valid_records: DataFrame, balance: DataFrame) -> DataFrame:
    """Positional pairs of balanced file pairs only; see ``rejected_file_pairs``."""
    ok = balance.filter("balanced").select("r1_file")
    return pair_mates_by_position(valid_records).join(ok, "r1_file", "left_semi")


def rejected_file_pairs(balance: DataFrame) -> DataFrame:
    """Side output of strict pairing: refused file pairs with both record counts."""
    return balance.filter(~F.col("balanced")).drop("balanced")


def split_pair_mates(pairs: DataFrame) -> DataFrame:
    """Two rows per pair, mate 1 and mate 2, with the SAM query name."""
    mates = pairs.select(
        "r1_file",
        "pair_id",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("mate"), F.col("r1.name").alias("name"), F.col("r1.seq").alias("seq"),
                         F.col("r1.qual").alias("qual")),
                F.struct(F.lit(2).alias("mate"), F.col("r2.name").alias("name"), F.col("r2.seq").alias("seq"),
                         F.col("r2.qual").alias("qual")),
            )
        ),
    )
    return mates.select("r1_file", "pair_id", "mate", read_qname(F.col("name")).alias("qname"), "seq", "qual")


def repartition_read_pairs(pairs: DataFrame, n: int = 0) -> DataFrame:
    """Hash pairs over ``n`` partitions by pair key; ``n == 0`` leaves them alone."""
    if n < 0:
        raise ValueError("partition count must be >= 0")
    return pairs.repartition(n, "r1_file", "pair_id") if n > 0 else pairs


def detect_mispaired_files(pairs: DataFrame) -> DataFrame:
    """Per lane: pairs, pairs whose mate names differ and the first such pair id."""
    differ = read_qname(F.col("r1.name")) != read_qname(F.col("r2.name"))
    return pairs.groupBy("r1_file").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(differ, 1)).alias("mismatches"),
        F.min(F.when(differ, F.col("pair_id"))).alias("first_mismatch"),
    )
