"""Pair resolution, mate rescue, mapping quality and reporting.

Concordant combinations are found with an equi-join on
``(lane, pair, contig, position bucket)``: the bucket is the start divided by
``max_frag`` and one side is repeated into the neighbouring buckets, so a
pair with many hits in repeats only combines hits that lie near each other,
never all hits with all.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions import align_kernel as ak
from dunlin.operators.scoring import band_column, fetch_windows, penalties, threshold_columns
from dunlin.operators.seeding import oriented
from dunlin.options import AlignOptions

PAIR = ("r1_file", "pair_id")
SIDE_FIELDS = ("contig", "start", "end", "reverse", "score", "read_len", "cigar", "md", "nm")
PLACEMENT_COLUMNS = (
    "r1_file", "pair_id", "pair_class", "contig1", "start1", "reverse1", "score1",
    "contig2", "start2", "reverse2", "score2", "score", "span",
)
ORDER = ("contig1", "start1", "reverse1", "contig2", "start2", "reverse2")


def _side(hits: DataFrame, mate: int) -> DataFrame:
    s = str(mate)
    return hits.filter(F.col("mate") == mate).select(
        *PAIR,
        F.col("contig_id").alias("contig" + s), F.col("start").alias("start" + s), F.col("end").alias("end" + s),
        F.col("reverse").alias("reverse" + s), F.col("score").alias("score" + s),
        F.col("read_len").alias("read_len" + s), F.col("cigar").alias("cigar" + s),
        F.col("md").alias("md" + s), F.col("nm").alias("nm" + s),
    )


def _null_side(mate: int) -> list[Column]:
    s = str(mate)
    types = {"contig": "bigint", "start": "bigint", "end": "bigint", "reverse": "boolean", "score": "int",
             "read_len": "int", "cigar": "string", "md": "string", "nm": "int"}
    return [F.lit(None).cast(t).alias(f + s) for f, t in types.items()]


def _span() -> Column:
    return F.greatest("end1", "end2") - F.least("start1", "start2")


def concordant(h1: DataFrame, h2: DataFrame, min_frag: int, max_frag: int) -> Column:
    fwd1 = ~F.col("reverse1")
    fs, fe = F.when(fwd1, F.col("start1")).otherwise(F.col("start2")), F.when(fwd1, F.col("end1")).otherwise(F.col("end2"))
    rs, re_ = F.when(fwd1, F.col("start2")).otherwise(F.col("start1")), F.when(fwd1, F.col("end2")).otherwise(F.col("end1"))
    return (
        (F.col("reverse1") != F.col("reverse2")) & (fs <= rs) & (fe <= re_)
        & (_span() >= min_frag) & (_span() <= max_frag)
    )


def resolve_mate_pairs(hits: DataFrame, min_frag: int = 0, max_frag: int = 500) -> DataFrame:
    """Pair placements: every concordant (CP) combination, else one discordant (DP), else unpaired (UP).

    Carries end, read length, CIGAR, MD and NM of both sides besides the
    placement columns, for SAM records.
    """
    width = max(1, max_frag)
    h1 = _side(hits, 1).withColumn("_b", F.floor(F.col("start1") / width).cast("long"))
    h2 = _side(hits, 2).withColumn(
        "_b", F.explode(F.array(*[F.floor(F.col("start2") / width).cast("long") + d for d in (-1, 0, 1)]))
    )
    cp = (
        h1.join(h2.hint("merge"), [*PAIR, "_b"])  # three rows a hit, which Spark does not foresee
        .filter((F.col("contig1") == F.col("contig2")) & concordant(h1, h2, min_frag, max_frag))
        .drop("_b")
        .withColumn("pair_class", F.lit("CP"))
    )
    counts = hits.groupBy(*PAIR).agg(
        F.count(F.when(F.col("mate") == 1, 1)).alias("n1"), F.count(F.when(F.col("mate") == 2, 1)).alias("n2")
    )
    cp_pairs = cp.select(*PAIR).distinct()
    rest = counts.join(cp_pairs, list(PAIR), "left_anti")
    one_each = rest.filter((F.col("n1") == 1) & (F.col("n2") == 1)).select(*PAIR)
    dp = (
        _side(hits, 1).join(_side(hits, 2), list(PAIR)).join(one_each, list(PAIR), "left_semi")
        .withColumn("pair_class", F.lit("DP"))
    )
    many = rest.filter(~((F.col("n1") == 1) & (F.col("n2") == 1))).select(*PAIR)
    up_hits = hits.join(many, list(PAIR), "left_semi")
    up1 = _side(up_hits, 1).select("*", *_null_side(2))
    up2 = _side(up_hits, 2).select(*PAIR, *_null_side(1), *[c + "2" for c in SIDE_FIELDS])
    up = up1.unionByName(up2).withColumn("pair_class", F.lit("UP"))
    cols = [*PAIR, "pair_class", *[f + s for s in ("1", "2") for f in SIDE_FIELDS]]
    placed = cp.select(*cols).unionByName(dp.select(*cols)).unionByName(up.select(*cols))
    return placed.withColumn(
        "score", F.when(F.col("pair_class") == "UP", F.coalesce("score1", "score2")).otherwise(F.col("score1") + F.col("score2"))
    ).withColumn(
        "span",
        F.when(
            (F.col("pair_class") == "CP") | ((F.col("pair_class") == "DP") & (F.col("contig1") == F.col("contig2"))),
            _span(),
        ),
    )


def placement_group(df: DataFrame) -> DataFrame:
    """Group of a placement: the pair (mate 0) for CP and DP, else the mate holding the hit."""
    return df.withColumn(
        "mate",
        F.when(F.col("pair_class") != "UP", F.lit(0)).when(F.col("start1").isNotNull(), F.lit(1)).otherwise(F.lit(2)),
    )


def rank_placements(placements: DataFrame, func: str = "L,-0.6,-0.6") -> DataFrame:
    """Rank placements within their group and attach best, second score and MAPQ."""
    g = placement_group(placements)
    w = Window.partitionBy(*PAIR, "mate").orderBy(
        F.col("score").desc(), *[F.col(c).asc_nulls_last() for c in ORDER]
    )
    _, m1 = threshold_columns(F.col("read_len1"), func)
    _, m2 = threshold_columns(F.col("read_len2"), func)
    m = F.when(F.col("mate") == 0, m1 + m2).when(F.col("mate") == 1, m1).otherwise(m2)
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "second_score", F.lead("score").over(w)
    ).withColumn("_m", m)
    s = F.coalesce(F.col("second_score"), F.col("_m"))
    best = F.col("score")
    raw = F.floor(F.lit(42) * (best - s) / (-F.col("_m")))
    mapq = F.when(
        F.col("_m") == 0, F.when((best > s) | F.col("second_score").isNull(), F.lit(42)).otherwise(F.lit(0))
    ).otherwise(F.least(F.lit(42), F.greatest(F.lit(0), raw)))
    return ranked.withColumn("group_mapq", F.when(F.col("rank") == 1, mapq.cast("int"))).drop("_m")


def compute_mapping_quality(placements: DataFrame, func: str = "L,-0.6,-0.6") -> DataFrame:
    """One row per group: best score, second-best score and MAPQ."""
    r = rank_placements(placements, func).filter(F.col("rank") == 1)
    return r.select(*PAIR, "mate", F.col("score").alias("best_score"), "second_score", F.col("group_mapq").alias("mapq"))


def report_placements(placements: DataFrame, k: int | None = 1, func: str = "L,-0.6,-0.6") -> DataFrame:
    """The first ``k`` placements of each group (all when ``k`` is None); MAPQ 255 beyond rank 1."""
    r = rank_placements(placements, func)
    if k is not None:
        if k < 1:
            raise ValueError("k must be >= 1")
        r = r.filter(F.col("rank") <= k)
    return r.withColumn("mapq", F.when(F.col("rank") == 1, F.col("group_mapq")).otherwise(F.lit(255)))


REPORT_COLUMNS = (
    "r1_file", "pair_id", "mate", "pair_class", "contig1", "start1", "reverse1", "score1",
    "contig2", "start2", "reverse2", "score2", "score", "mapq", "rank",
)


def rescue_unaligned_mates(placements: DataFrame, hits: DataFrame, prepared: DataFrame, tiles: DataFrame,
                           opts: AlignOptions = AlignOptions()) -> DataFrame:
    """For pairs without a concordant placement, align the other mate beside each hit.

    The other mate, on the opposite strand, is aligned end to end anywhere in
    the ``max_frag`` window where it would be concordant with the anchor.
    Returns one row per anchor whose best score passes the other mate's
    minimum, with the rescued hit's columns.
    """
    cp = placements.filter(F.col("pair_class") == "CP").select(*PAIR).distinct()
    anchors = hits.join(cp, list(PAIR), "left_anti").select(
        *PAIR, F.col("mate").alias("anchor_mate"), "contig_id", F.col("start").alias("anchor_start"),
        F.col("end").alias("anchor_end"), F.col("reverse").alias("anchor_reverse"),
    )
    other = oriented(prepared).select(
        "r1_file", "pair_id", (3 - F.col("mate")).alias("anchor_mate"), F.col("mate").alias("other_mate"),
        F.col("reverse").alias("other_reverse"), (~F.col("reverse")).alias("anchor_reverse"), "oseq", "oqual",
    )
    rows = anchors.join(other.hint("merge"), [*PAIR, "anchor_mate", "anchor_reverse"])
    W = opts.max_frag
    rows = rows.withColumn("read_len", F.length("oseq").cast("int"))
    t, m = threshold_columns(F.col("read_len"), opts.score_min)
    # Paths drift at most ``drift``, the longest gap the minimum score allows.
    rows = rows.withColumn("min_score", m).withColumn("drift", F.coalesce(band_column(t, opts), F.lit(0)))
    starts = F.lit(W) - F.col("read_len") + F.col("drift")
    rows = rows.filter((F.col("read_len") > 0) & F.col("min_score").isNotNull() & (starts >= 0))
    # The fragment, and so all of the other mate, lies in [ws0, ws0 + W):
    # a forward anchor begins it, a reverse anchor ends it.
    forward = ~F.col("anchor_reverse")
    rows = rows.withColumn("ws0", F.when(forward, F.col("anchor_start")).otherwise(F.col("anchor_end") - W))
    rows = rows.withColumn("band", F.ceil(starts / 2).cast("int")).withColumn("base", F.col("ws0") - F.col("drift"))
    # The mate may not end before a forward anchor's end, nor start after a
    # reverse anchor's start, and the fragment has its least length.
    end_min = F.greatest(F.col("anchor_end"), F.col("anchor_start") + opts.min_frag) - F.col("base")
    start_max = F.least(F.col("anchor_start"), F.col("anchor_end") - opts.min_frag) - F.col("base")
    rows = rows.withColumn("end_min", F.when(forward, end_min).otherwise(F.lit(0).cast("long"))).withColumn(
        "start_max", F.when(forward, F.lit(W) + F.col("drift")).otherwise(start_max)
    )
    rows = rows.withColumn("ws", F.greatest(F.lit(0).cast("long"), "ws0")).withColumn("we", F.col("ws0") + W)
    anchor = (*PAIR, "anchor_mate", "contig_id", "anchor_start", "anchor_end", "anchor_reverse")
    rows = fetch_windows(rows.filter("we > ws"), tiles, opts, anchor, PAIR).withColumn("lead", F.col("base") - F.col("ws"))
    rows = rows.select(
        *anchor, "other_mate", "other_reverse", "read_len", "oseq", "oqual", "window", "lead", "band", "drift",
        "min_score", "start_max", "end_min", "base",
    )
    schema = (
        "r1_file string, pair_id bigint, anchor_mate int, contig_id bigint, anchor_start bigint, anchor_end bigint, "
        "anchor_reverse boolean, other_mate int, other_reverse boolean, read_len int, score int, start bigint, "
        "end bigint, cigar string, md string, nm int"
    )
    scored = rows.mapInPandas(functools.partial(ak.gapped_batches, p=penalties(opts)), schema)
    return scored.filter(F.col("cigar").isNotNull() & (F.col("score") >= m))


def rescued_hits(rescued: DataFrame) -> DataFrame:
    """Rescue rows as hits of the other mate."""
    return rescued.select(
        "r1_file", "pair_id", F.col("other_mate").alias("mate"), F.col("other_reverse").alias("reverse"),
        "contig_id", "start", "end", "read_len", "score", "cigar", "md", "nm",
    )
