"""Per-mate projections before alignment: quality decoding, base normalisation, trimming.

Quality strings are recoded with ``translate`` over a fixed character
table, so decoding stays a JVM string function inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.text import normalize_bases

MAX_Q = 93


def _chars(codes) -> str:
    return "".join(chr(c) for c in codes)


def _bad_char_error(qual: Column, lo: int, hi: int, low_code: str, high_code: str) -> Column:
    """Error of the first character outside ``[lo, hi]``: ``low_code`` below, ``high_code`` above."""
    bad = F.regexp_extract(qual, f"[^\\x{{{lo:x}}}-\\x{{{hi:x}}}]", 0)
    return F.when(bad == "", F.lit(None)).when(F.ascii(bad) < lo, F.lit(low_code)).otherwise(F.lit(high_code))


def phred_columns(qual: Column, offset: int = 33) -> tuple[Column, Column]:
    """``(qual, error)``: Phred+offset text recoded as Phred+33, or null with the error."""
    if offset not in (33, 64):
        raise ValueError("Phred offset must be 33 or 64")
    lo, hi = offset, offset + MAX_Q
    err = _bad_char_error(qual, lo, hi, "negative_quality", "high_quality")
    out = qual if offset == 33 else F.translate(qual, _chars(range(lo, hi + 1)), _chars(range(33, 33 + MAX_Q + 1)))
    return F.when(err.isNull(), out), err


def solexa_to_phred(s: int) -> int:
    """Phred quality of a Solexa quality ``s``: round(10*log10(1 + 10^(s/10))), halves up."""
    return int(math.floor(10 * math.log10(1 + 10 ** (s / 10)) + 0.5))


SOLEXA_MIN = -5


def solexa_columns(qual: Column) -> tuple[Column, Column]:
    """``(qual, error)``: Solexa+64 text converted to Phred+33; S below -5 is ``below_range``."""
    lo = 64 + SOLEXA_MIN
    hi = 64 + MAX_Q
    src = _chars(range(lo, hi + 1))
    dst = _chars(solexa_to_phred(c - 64) + 33 for c in range(lo, hi + 1))
    err = _bad_char_error(qual, lo, hi, "below_range", "high_quality")
    return F.when(err.isNull(), F.translate(qual, src, dst)), err


def decode_phred_qualities(mates: DataFrame, offset: int = 33) -> DataFrame:
    """Every mate's qualities recoded from Phred+offset to Phred+33."""
    q, e = phred_columns(F.col("qual"), offset)
    return mates.select("r1_file", "pair_id", "mate", q.alias("qual"), e.alias("error"))


def convert_solexa_qualities(mates: DataFrame, lanes: DataFrame) -> DataFrame:
    """Mates of lanes whose resolved sheet row says ``solexa``, converted to Phred+33."""
    sol = lanes.filter(F.col("quality_encoding") == "solexa").select("r1_file")
    q, e = solexa_columns(F.col("qual"))
    return mates.join(sol, "r1_file", "left_semi").select("r1_file", "pair_id", "mate", q.alias("qual"), e.alias("error"))


def normalize_qualities_by_sheet(mates: DataFrame, lanes: DataFrame) -> DataFrame:
    """Qualities to Phred+33 per the lane's encoding and bases to upper-case ACGTN.

    Lanes without a resolved sheet row or with an unknown encoding are left out.
    """
    enc = lanes.select("r1_file", "quality_encoding").filter(
        F.col("quality_encoding").isin("phred33", "phred64", "solexa")
    )
    q33, e33 = phred_columns(F.col("qual"), 33)
    q64, e64 = phred_columns(F.col("qual"), 64)
    qs, es = solexa_columns(F.col("qual"))
    e = F.col("quality_encoding")
    qual = F.when(e == "phred33", q33).when(e == "phred64", q64).otherwise(qs)
    err = F.when(e == "phred33", e33).when(e == "phred64", e64).otherwise(es)
    return mates.join(enc, "r1_file").select(
        "r1_file", "pair_id", "mate", "qname", normalize_bases(F.col("seq")).alias("seq"),
        qual.alias("qual"), err.alias("error"),
    )


def trim_columns(seq: Column, qual: Column, trim5: Column, trim3: Column) -> tuple[Column, Column]:
    t5 = F.greatest(F.coalesce(trim5, F.lit(0)), F.lit(0))
    t3 = F.greatest(F.coalesce(trim3, F.lit(0)), F.lit(0))
    n = F.greatest(F.length(seq) - t5 - t3, F.lit(0))
    return seq.substr(t5 + 1, n), qual.substr(t5 + 1, n)


def trim_read_ends(mates: DataFrame, lanes: DataFrame) -> DataFrame:
    """Cut the lane's trim5 and trim3 bases (and qualities) from every mate; 0 without a sheet row."""
    t = lanes.select("r1_file", "trim5", "trim3")
    s, q = trim_columns(F.col("seq"), F.col("qual"), F.col("trim5"), F.col("trim3"))
    return mates.join(t, "r1_file", "left").select(
        "r1_file", "pair_id", "mate", "qname", s.alias("seq"), q.alias("qual")
    )


def prepare_mates(mates: DataFrame, lanes: DataFrame) -> DataFrame:
    """Mates ready for alignment: decoded, normalised, error-free, then trimmed."""
    norm = normalize_qualities_by_sheet(mates, lanes).filter(F.col("error").isNull()).drop("error")
    return trim_read_ends(norm, lanes)


def prepare_pairs(pairs: DataFrame, lanes: DataFrame) -> DataFrame:
    """Pairs whose two mates both decode cleanly, each mate prepared as in ``prepare_mates``.

    Works on the pair row, so keeping or dropping a pair needs no shuffle.
    Returns ``r1_file, pair_id, m1, m2`` with structs ``qname, seq, qual``.
    """
    from dunlin.functions.text import read_qname

    enc = lanes.select("r1_file", "quality_encoding", "trim5", "trim3").filter(
        F.col("quality_encoding").isin("phred33", "phred64", "solexa")
    )
    j = pairs.join(enc, "r1_file")
    e = F.col("quality_encoding")

    def mate(side: str):
        qual = F.col(f"{side}.qual")
        q33, e33 = phred_columns(qual, 33)
        q64, e64 = phred_columns(qual, 64)
        qs, es = solexa_columns(qual)
        q = F.when(e == "phred33", q33).when(e == "phred64", q64).otherwise(qs)
        err = F.when(e == "phred33", e33).when(e == "phred64", e64).otherwise(es)
        seq, q = trim_columns(normalize_bases(F.col(f"{side}.seq")), q, F.col("trim5"), F.col("trim3"))
        return F.struct(read_qname(F.col(f"{side}.name")).alias("qname"), seq.alias("seq"), q.alias("qual")), err

    m1, e1 = mate("r1")
    m2, e2 = mate("r2")
    return j.filter(e1.isNull() & e2.isNull()).select("r1_file", "pair_id", m1.alias("m1"), m2.alias("m2"))


def mates_of(prepared_pairs: DataFrame) -> DataFrame:
    """The two prepared mates of each prepared pair as rows."""
    return prepared_pairs.select(
        "r1_file", "pair_id",
        F.inline(F.array(
            F.struct(F.lit(1).alias("mate"), F.col("m1.qname").alias("qname"), F.col("m1.seq").alias("seq"),
                     F.col("m1.qual").alias("qual")),
            F.struct(F.lit(2).alias("mate"), F.col("m2.qname").alias("qname"), F.col("m2.seq").alias("seq"),
                     F.col("m2.qual").alias("qual")),
        )),
    )
