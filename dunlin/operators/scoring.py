"""Scoring candidates against the genome and the minimum-score test.

Each candidate fetches only its genome window: an equi-join on
``(contig_id, tile)`` followed by a ``substring`` of each tile, so the
Python workers receive a few hundred bases per row, never a contig.  A range
predicate on positions would plan as a nested loop; the tile number turns it
into a hash or broadcast equi-join.
"""

from __future__ import annotations

import functools
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions import align_kernel as ak
from dunlin.operators.seeding import MATE_KEYS, oriented
from dunlin.options import AlignOptions
from dunlin.session import spread

# Workers receive the kernel by value, so they need nothing but NumPy and pandas.
cloudpickle.register_pickle_by_value(ak)

CANDIDATE_KEYS = (*MATE_KEYS, "reverse", "contig_id", "diagonal")
HIT_COLUMNS = (
    "r1_file", "pair_id", "mate", "reverse", "contig_id", "start", "end", "read_len", "score", "cigar", "md", "nm",
)


def parse_score_min(func: str) -> tuple[str, Decimal, Decimal]:
    kind, a, b = (x.strip() for x in func.split(","))
    if kind not in ("C", "L", "S", "G"):
        raise ValueError(f"unknown score function {func!r}")
    return kind, Decimal(a), Decimal(b)


def threshold_columns(length: Column, func: str = "L,-0.6,-0.6") -> tuple[Column, Column]:
    """``(threshold, min_passing_score)`` for reads of ``length``: a + b * g(len).

    C and L are computed in decimals so the ceiling is exact; S and G use
    doubles.  G is null for length 0.
    """
    kind, a, b = parse_score_min(func)
    da, db = F.lit(a).cast("decimal(20,10)"), F.lit(b).cast("decimal(20,10)")
    if kind in ("C", "L"):
        g = F.lit(0).cast("decimal(20,10)") if kind == "C" else length.cast("decimal(20,10)")
        exact = da + db * g
        return exact.cast("double"), F.ceil(exact).cast("int")
    g = F.sqrt(length.cast("double")) if kind == "S" else F.when(length > 0, F.log(length.cast("double")))
    t = F.lit(float(a)) + F.lit(float(b)) * g
    return t, F.ceil(t).cast("int")


def min_score_thresholds(prepared: DataFrame, func: str = "L,-0.6,-0.6") -> DataFrame:
    """One row per distinct prepared read length with its threshold and minimum passing score."""
    lengths = prepared.select(F.length("seq").cast("int").alias("read_len")).distinct()
    t, m = threshold_columns(F.col("read_len"), func)
    return lengths.select("read_len", t.alias("threshold"), m.alias("min_passing_score"))


def band_column(threshold: Column, opts: AlignOptions) -> Column:
    """Half-width of the start band: max(0, floor((-t - open) / extend))."""
    gap_open = min(opts.read_gap_open, opts.ref_gap_open)
    gap_ext = min(opts.read_gap_extend, opts.ref_gap_extend)
    return F.greatest(F.lit(0), F.floor((-threshold - gap_open) / gap_ext)).cast("int")


def penalties(opts: AlignOptions) -> ak.Penalties:
    return ak.Penalties(
        opts.n_penalty, opts.mismatch_max, opts.mismatch_min, opts.read_gap_open, opts.read_gap_extend,
        opts.ref_gap_open, opts.ref_gap_extend,
    )


def fetch_windows(rows: DataFrame, tiles: DataFrame, opts: AlignOptions, key: tuple[str, ...], by: tuple[str, ...]) -> DataFrame:
    """Attach ``window`` = genome bases [ws, we) of ``contig_id``, cut short at the contig's end.

    ``key`` identifies a row.  A window longer than a tile is put together
    from the tiles it spans, so reads and fragments may have any length.
    Rows come back spread by ``by``, some of the key's columns.
    """
    first = F.floor(F.col("ws") / opts.stride).cast("long")
    last = F.greatest(first, F.ceil((F.col("we") - opts.overlap) / opts.stride).cast("long") - 1)
    keyed = rows.withColumn("_last", last).withColumn("tile", F.explode(F.sequence(first, last)))
    t = tiles.select("contig_id", "tile", F.col("start").alias("_tstart"), F.col("seq").alias("_tseq"))
    lo = F.greatest("ws", "_tstart")
    hi = F.when(F.col("tile") == F.col("_last"), F.col("we")).otherwise(F.col("_tstart") + opts.stride)
    piece = F.col("_tseq").substr((lo - F.col("_tstart") + 1).cast("int"), (hi - lo).cast("int"))
    rest = [c for c in rows.columns if c not in key]
    pieces = keyed.join(t, ["contig_id", "tile"]).select(*key, F.struct(*rest).alias("_row"), F.struct("tile", piece.alias("piece")).alias("_piece"))
    whole = spread(pieces, *by).groupBy(*key).agg(F.first("_row").alias("_row"), F.sort_array(F.collect_list("_piece")).alias("_pieces"))
    return whole.select(*key, "_row.*", F.array_join("_pieces.piece", "").alias("window"))


def _candidate_reads(candidates: DataFrame, prepared: DataFrame) -> DataFrame:
    # Compressed reads look small enough to broadcast, but take ten times that on the driver.
    o = oriented(prepared).hint("merge")
    return candidates.select(*MATE_KEYS, "reverse", "contig_id", "diagonal").join(o, [*MATE_KEYS, "reverse"])


def score_ungapped_candidates(candidates: DataFrame, prepared: DataFrame, tiles: DataFrame,
                              opts: AlignOptions = AlignOptions()) -> DataFrame:
    """Lay each read without gaps at its candidate diagonal; candidates leaving the contig are dropped."""
    rows = _candidate_reads(candidates, prepared).withColumn("read_len", F.length("oseq").cast("int"))
    rows = rows.filter((F.col("diagonal") >= 0) & (F.col("read_len") > 0))
    rows = rows.withColumn("ws", F.col("diagonal")).withColumn("we", F.col("diagonal") + F.col("read_len"))
    rows = fetch_windows(rows, tiles, opts, CANDIDATE_KEYS, MATE_KEYS).filter(F.length("window") == F.col("read_len"))
    rows = rows.select(*MATE_KEYS, "reverse", "contig_id", "diagonal", "read_len", "oseq", "oqual", "window")
    schema = (
        "r1_file string, pair_id bigint, mate int, reverse boolean, contig_id bigint, diagonal bigint, "
        "read_len int, score int, nm int, md string"
    )
    scored = rows.mapInPandas(functools.partial(ak.ungapped_batches, p=penalties(opts)), schema)
    return scored.select(
        *MATE_KEYS, "reverse", "contig_id", F.col("diagonal").alias("start"),
        (F.col("diagonal") + F.col("read_len")).alias("end"), "read_len", "score",
        F.concat(F.col("read_len").cast("string"), F.lit("M")).alias("cigar"), "md", "nm",
    )


def score_gapped_candidates(candidates: DataFrame, prepared: DataFrame, tiles: DataFrame,
                            opts: AlignOptions = AlignOptions(), traceback_below_min: bool = True) -> DataFrame:
    """Best end-to-end alignment with gaps near each candidate diagonal.

    With ``traceback_below_min`` false, rows below the minimum score carry no
    alignment, and a score that leaves out gaps too long to pass; alignment
    jobs use that since such rows are filtered next.
    """
    rows = _candidate_reads(candidates, prepared).withColumn("read_len", F.length("oseq").cast("int"))
    t, m = threshold_columns(F.col("read_len"), opts.score_min)
    rows = rows.withColumn("band", F.coalesce(band_column(t, opts), F.lit(0))).withColumn(
        "min_score", F.coalesce(m, F.lit(0)) if not traceback_below_min else F.lit(-(1 << 30))
    )
    # No alignment that beats the ungapped one, at six a base, has more than 2 * read_len bases in gaps.
    rows = rows.withColumn("drift", 2 * F.col("read_len") if traceback_below_min else F.col("band"))
    rows = rows.filter((F.col("read_len") > 0) & (F.col("diagonal") + F.col("band") >= 0))
    around = F.col("band") + F.col("drift")
    rows = rows.withColumn("base", F.col("diagonal") - around).withColumn(
        "ws", F.greatest(F.lit(0).cast("long"), "base")
    ).withColumn("we", F.col("diagonal") + F.col("read_len") + around)
    rows = fetch_windows(rows, tiles, opts, CANDIDATE_KEYS, MATE_KEYS).withColumn("lead", F.col("base") - F.col("ws"))
    rows = rows.select(
        *CANDIDATE_KEYS, "read_len", "oseq", "oqual", "window", "lead", "band", "drift", "min_score", "base",
    )
    schema = (
        "r1_file string, pair_id bigint, mate int, reverse boolean, contig_id bigint, diagonal bigint, "
        "read_len int, score int, start bigint, end bigint, cigar string, md string, nm int"
    )
    scored = rows.mapInPandas(functools.partial(ak.gapped_batches, p=penalties(opts)), schema)
    return scored.select(*HIT_COLUMNS, "diagonal")


def filter_min_score(hits: DataFrame, func: str = "L,-0.6,-0.6") -> DataFrame:
    """Hits scoring at least the minimum for their read length; null thresholds drop the row."""
    _, m = threshold_columns(F.col("read_len"), func)
    return hits.filter(m.isNotNull() & (F.col("score") >= m))


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Collapse hits that neighbouring diagonals turned into one alignment.

    Among hits of a mate and strand sharing a start, or sharing an end, only
    the best (then leftmost) stays, so repeats are not counted twice.
    """
    key = [*MATE_KEYS, "reverse", "contig_id"]
    by_start = Window.partitionBy(*key, "start").orderBy(F.col("score").desc(), F.col("end"))
    h = hits.withColumn("_k", F.row_number().over(by_start)).filter("_k = 1")
    by_end = Window.partitionBy(*key, "end").orderBy(F.col("score").desc(), F.col("start"))
    return h.withColumn("_k", F.row_number().over(by_end)).filter("_k = 1").drop("_k")
