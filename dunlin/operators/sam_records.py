"""SAM records, header and read groups from placements.

Records are built per pair from its reported placement(s): one shuffle
gathers a pair's best placement and unpaired hits, then ``inline`` emits
the two mate records side by side, so mate fields (RNEXT, PNEXT, opposite
TLEN) are computed from the same row and always mirror each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.ordinal import dense_ordinal
from dunlin.functions.text import reverse_complement

RECORD_COLUMNS = (
    "r1_file", "pair_id", "mate", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
    "seq", "qual", "score", "md", "nm", "pair_class",
)
HIT_FIELDS = ("contig", "start", "end", "reverse", "score", "cigar", "md", "nm")


def _hit(prefix: str, side: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{f}{side}").alias(f) for f in HIT_FIELDS])


def build_sam_records(best: DataFrame, prepared_pairs: DataFrame, contigs: DataFrame, keys: tuple[str, ...] = ("r1_file", "pair_id")) -> DataFrame:
    """One record per mate of every prepared pair; unaligned mates included.

    ``best`` holds rank-1 placements with ``mate`` (group: 0 pair, 1 or 2 an
    unpaired mate), ``mapq`` and ``second_score``; ``prepared_pairs`` has one
    row per pair with structs ``m1`` and ``m2`` (``qname, seq, qual``).  Both
    may hold a pair several times, told apart by further ``keys``.
    """
    pair_keys = list(keys)
    b = best.select(
        *pair_keys, "mate", "pair_class", "mapq", _hit("", "1").alias("h1"), _hit("", "2").alias("h2"),
        (F.col("second_score") if "second_score" in best.columns else F.lit(None).cast("int")).alias("xs"),
    )
    per_pair = b.groupBy(*pair_keys).agg(
        F.max(F.when(F.col("mate") == 0, F.struct("pair_class", "mapq", "h1", "h2", "xs"))).alias("p"),
        F.max(F.when(F.col("mate") == 1, F.struct("mapq", "h1", "xs"))).alias("u1"),
        F.max(F.when(F.col("mate") == 2, F.struct("mapq", "h2", "xs"))).alias("u2"),
    )
    m = prepared_pairs.select(*pair_keys, "m1", "m2")
    j = m.join(per_pair, pair_keys, "left")
    paired = F.col("p").isNotNull()
    h1 = F.when(paired, F.col("p.h1")).otherwise(F.col("u1.h1"))
    h2 = F.when(paired, F.col("p.h2")).otherwise(F.col("u2.h2"))
    j = j.select(
        *pair_keys, "m1", "m2", h1.alias("h1"), h2.alias("h2"),
        F.when(paired, F.col("p.pair_class")).otherwise(F.lit("UP")).alias("cls"),
        F.when(paired, F.col("p.mapq")).otherwise(F.col("u1.mapq")).alias("q1"),
        F.when(paired, F.col("p.mapq")).otherwise(F.col("u2.mapq")).alias("q2"),
        F.when(paired, F.col("p.xs")).otherwise(F.col("u1.xs")).alias("xs1"),
        F.when(paired, F.col("p.xs")).otherwise(F.col("u2.xs")).alias("xs2"),
    )
    j = j.withColumn("h1", F.when(F.col("h1.start").isNotNull(), F.col("h1"))).withColumn(
        "h2", F.when(F.col("h2.start").isNotNull(), F.col("h2"))
    )
    names = contigs.select(F.col("contig_id"), F.col("rname"))
    n1 = names.select(F.col("contig_id").alias("_c1"), F.col("rname").alias("rn1"))
    n2 = names.select(F.col("contig_id").alias("_c2"), F.col("rname").alias("rn2"))
    j = j.withColumn("_c1", F.col("h1.contig")).withColumn("_c2", F.col("h2.contig"))
    j = j.join(n1, "_c1", "left").join(n2, "_c2", "left")

    def record(me: str, other: str, mate: int) -> Column:
        hm, ho = F.col("h" + me), F.col("h" + other)
        has, other_has = hm.isNotNull(), ho.isNotNull()
        rname = F.coalesce(F.col("rn" + me), F.col("rn" + other))
        orname = F.coalesce(F.col("rn" + other), F.col("rn" + me))
        pos = F.coalesce(hm["start"], ho["start"]) + 1
        opos = F.coalesce(ho["start"], hm["start"]) + 1
        flag = (
            F.lit(1 + (64 if mate == 1 else 128))
            + F.when(F.col("cls") == "CP", 2).otherwise(0)
            + F.when(~has, 4).otherwise(0)
            + F.when(~other_has, 8).otherwise(0)
            + F.when(F.coalesce(hm["reverse"], F.lit(False)), 16).otherwise(0)
            + F.when(F.coalesce(ho["reverse"], F.lit(False)), 32).otherwise(0)
        )
        same = has & other_has & (hm["contig"] == ho["contig"])
        span = F.greatest(hm["end"], ho["end"]) - F.least(hm["start"], ho["start"])
        left = (hm["start"] < ho["start"]) | ((hm["start"] == ho["start"]) & F.lit(mate == 1))
        tlen = F.when(same, F.when(left, span).otherwise(-span)).otherwise(F.lit(0)).cast("long")
        mt = F.col("m" + me)
        rev = F.coalesce(hm["reverse"], F.lit(False))
        return F.struct(
            F.lit(mate).alias("mate"),
            mt["qname"].alias("qname"),
            flag.cast("int").alias("flag"),
            rname.alias("rname"),
            pos.cast("long").alias("pos"),
            F.when(has, F.col("q" + me)).otherwise(F.lit(0)).cast("int").alias("mapq"),
            hm["cigar"].alias("cigar"),
            F.when(rname.isNotNull() & (rname == orname), F.lit("=")).otherwise(orname).alias("rnext"),
            opos.cast("long").alias("pnext"),
            tlen.alias("tlen"),
            F.when(rev, reverse_complement(mt["seq"])).otherwise(mt["seq"]).alias("seq"),
            F.when(rev, F.reverse(mt["qual"])).otherwise(mt["qual"]).alias("qual"),
            hm["score"].cast("int").alias("score"),
            hm["md"].alias("md"),
            hm["nm"].cast("int").alias("nm"),
            F.when(has, F.col("cls")).otherwise(F.lit("UP")).alias("pair_class"),
            F.when(has, F.col("xs" + me)).cast("int").alias("second_score"),
            ho["score"].cast("int").alias("mate_score"),
        )

    out = j.select(*pair_keys, F.inline(F.array(record("1", "2", 1), record("2", "1", 2))))
    return out


def build_ranked_records(reported: DataFrame, prepared_pairs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Records of several placements, with ``rank``: one primary for each mate, all others secondary.

    ``reported`` holds the placements to write, ranked within their groups.
    Mates of one placement refer to each other.  A mate that aligned by itself
    refers to the first placement of the other, which is laid beside each of
    its further ones for that.
    """
    pair = ["r1_file", "pair_id"]
    first = build_sam_records(reported.where("rank = 1"), prepared_pairs, contigs).withColumn("rank", F.lit(1))
    later = reported.where("rank > 1").withColumn("of", F.col("mate")).withColumn("at", F.col("rank"))
    alone = later.where("mate > 0").select(*pair, "of", "at")
    partners = reported.where("rank = 1 and mate > 0").join(alone, pair).where("mate <> of")
    rows = later.unionByName(partners.select(later.columns))
    pairs = prepared_pairs.join(rows.select(*pair, "of", "at").distinct(), pair)
    more = build_sam_records(rows, pairs, contigs, (*pair, "of", "at")).where("of = 0 or of = mate")
    more = more.withColumn("flag", F.col("flag").bitwiseOR(256)).withColumn("mapq", F.lit(255)).withColumnRenamed("at", "rank").drop("of")
    return first.unionByName(more)


def drop_unaligned(records: DataFrame) -> DataFrame:
    """Records whose read aligned (flag bit 4 unset); an aligned mate of an unaligned read stays."""
    return records.filter((F.col("flag").bitwiseAND(4)) == 0)


def restore_input_order(records: DataFrame) -> DataFrame:
    """``ord``: 0-based position in (r1_file, pair_id, mate) order, computed without a global sort task."""
    return dense_ordinal(records, [], ["r1_file"], "pair_id", ["mate"])


def sam_header(contigs: DataFrame, no_hd: bool = False, no_sq: bool = False) -> DataFrame:
    """``@HD`` then one ``@SQ`` per contig in contig order; ``no_hd`` drops all, ``no_sq`` the @SQ lines."""
    spark = contigs.sparkSession
    hd = spark.createDataFrame([(-1, "@HD\tVN:1.0\tSO:unsorted")], "k long, line string")
    sq = contigs.select(
        F.col("contig_id").alias("k"),
        F.format_string("@SQ\tSN:%s\tLN:%d", F.col("rname"), F.col("length")).alias("line"),
    )
    if no_hd:
        return hd.limit(0).select(F.lit(0).cast("long").alias("line_no"), "line")
    lines = hd if no_sq else hd.unionByName(sq)
    return dense_ordinal(lines.withColumn("_z", F.col("k") + 1), [], [], "_z", name="line_no").select(
        "line_no", "line"
    )


def tag_read_group(lanes: DataFrame) -> DataFrame:
    """Read-group header line per lane with a read-group id or fields; fields without an id are an error."""
    has_fields = F.size(F.coalesce("rg_fields", F.array().cast("array<string>"))) > 0
    rows = lanes.filter(F.col("read_group_id").isNotNull() | has_fields)
    line = F.concat_ws(
        "\t", F.lit("@RG"), F.concat(F.lit("ID:"), F.col("read_group_id")),
        F.coalesce("rg_fields", F.array().cast("array<string>")),
    )
    return rows.select(
        "r1_file", "read_group_id",
        F.when(F.col("read_group_id").isNotNull(), line).alias("rg_line"),
        F.when(F.col("read_group_id").isNull(), F.lit("rg_without_id")).alias("error"),
    )


def sam_text(records: DataFrame, read_group: Column | None = None) -> Column:
    """Tab-separated SAM line of a record: 11 fields, then AS, XS, NM, MD, YS, YT, RG tags."""
    def s(c):
        return F.coalesce(F.col(c), F.lit("*"))

    def n(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("0"))

    tags = [
        F.when(F.col("score").isNotNull(), F.concat(F.lit("AS:i:"), F.col("score").cast("string"))),
        F.when(F.col("second_score").isNotNull(), F.concat(F.lit("XS:i:"), F.col("second_score").cast("string"))),
        F.when(F.col("nm").isNotNull(), F.concat(F.lit("NM:i:"), F.col("nm").cast("string"))),
        F.when(F.col("md").isNotNull(), F.concat(F.lit("MD:Z:"), F.col("md"))),
        F.when(F.col("mate_score").isNotNull(), F.concat(F.lit("YS:i:"), F.col("mate_score").cast("string"))),
        F.concat(F.lit("YT:Z:"), F.col("pair_class")),
    ]
    if read_group is not None:
        tags.append(F.when(read_group.isNotNull(), F.concat(F.lit("RG:Z:"), read_group)))
    return F.concat_ws(
        "\t", s("qname"), n("flag"), s("rname"), n("pos"), n("mapq"), s("cigar"), s("rnext"), n("pnext"),
        n("tlen"), F.when(F.col("seq") == "", F.lit("*")).otherwise(s("seq")),
        F.when(F.col("qual") == "", F.lit("*")).otherwise(s("qual")), *tags,
    )
