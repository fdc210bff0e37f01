"""Genome FASTA lines to contigs, per-line base offsets and overlapping tiles.

A contig can be hundreds of megabases, so it is never held as one string.
Each sequence line gets its base offset inside its contig from a two-level
prefix sum: per block of ``BLOCK`` lines first (a small table), then inside
the block.  Tiles are then assembled from the pieces of the lines that
overlap them, so every group is bounded by the tile size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.session import spread

BLOCK = 4096
BLANKS = r"[ \t\r]"


def _blocked_positions(lines: DataFrame, block: int) -> DataFrame:
    """Add, to every line, the header line it belongs to and its base offset in the file."""
    is_hdr = F.col("line").startswith(">")
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        is_hdr.alias("is_hdr"),
        F.when(is_hdr, F.lit(0)).otherwise(F.length(F.regexp_replace("line", BLANKS, ""))).cast("long").alias("n"),
        F.expr(f"line_no div {block}").alias("blk"),
    )
    blocks = base.groupBy("file_name", "blk").agg(
        F.sum("n").alias("blen"), F.max(F.when(F.col("is_hdr"), F.col("line_no"))).alias("bhdr")
    )
    before = Window.partitionBy("file_name").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name",
        "blk",
        F.coalesce(F.sum("blen").over(before), F.lit(0)).alias("base0"),
        F.max("bhdr").over(before).alias("hdr0"),
    )
    inner_before = Window.partitionBy("file_name", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inner_upto = Window.partitionBy("file_name", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return base.join(blocks, ["file_name", "blk"]).select(
        "file_name",
        "line_no",
        "line",
        "is_hdr",
        "n",
        (F.col("base0") + F.coalesce(F.sum("n").over(inner_before), F.lit(0))).alias("gpos"),
        F.coalesce(F.max(F.when(F.col("is_hdr"), F.col("line_no"))).over(inner_upto), F.col("hdr0")).alias("hdr"),
    )


def distinct_lines(reference_lines: DataFrame) -> DataFrame:
    """Lines of the FASTA with repeated (file_name, line_no) rows counted once."""
    return reference_lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])


def position_lines(reference_lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Distinct FASTA lines with header flag, base count, file offset and owning header line.

    Several genome tables derive from this one; jobs building more than one
    of them checkpoint it once instead of recomputing the prefix sums.
    """
    return _blocked_positions(distinct_lines(reference_lines), block)


def genome_lines(reference_lines: DataFrame, block: int = BLOCK,
                 positioned: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split FASTA lines into a header table and positioned sequence lines.

    Returns ``(headers, seq_lines)``.  ``headers`` has ``file_name, hdr_line,
    contig_id, rname, description, hdr_gpos``; ``seq_lines`` has
    ``file_name, line_no, line, hdr_line, contig_id, offset, n`` where
    ``offset`` is the 0-based position of the line's first base in its contig
    (``contig_id`` is null for lines before a file's first header).
    """
    pos = positioned if positioned is not None else position_lines(reference_lines, block)
    # The header table is the contig catalogue (one row per contig, like the
    # SAM header); numbering it in file order is a small global window.
    order = Window.orderBy("file_name", "hdr_line")
    text = F.substring(F.col("line"), 2, 1 << 30)
    headers = pos.filter("is_hdr").select(
        "file_name",
        F.col("line_no").alias("hdr_line"),
        F.regexp_extract(text, r"^([^ \t\r]*)", 1).alias("rname"),
        F.regexp_replace(
            F.regexp_extract(text, r"(?s)^[^ \t\r]*[ \t]?(.*)\z", 1), r"^[ \t\r]+|[ \t\r]+\z", ""
        ).alias("description"),
        F.col("gpos").alias("hdr_gpos"),
    ).withColumn("contig_id", (F.row_number().over(order) - 1).cast("long"))
    headers = headers.withColumn(
        "description", F.when(F.col("description") == "", F.lit(None)).otherwise(F.col("description"))
    )
    seq = pos.filter(~F.col("is_hdr")).select(
        "file_name", "line_no", "line", "n", "gpos", F.col("hdr").alias("hdr_line")
    )
    seq = seq.join(headers.select("file_name", "hdr_line", "contig_id", "hdr_gpos"), ["file_name", "hdr_line"], "left")
    seq = seq.select(
        "file_name", "line_no", "line", "hdr_line", "contig_id",
        (F.col("gpos") - F.col("hdr_gpos")).alias("offset"), "n",
    )
    return headers, seq


def _count(pattern: str) -> F.Column:
    kept = F.regexp_replace(F.regexp_replace("line", BLANKS, ""), pattern, "")
    return F.length(kept).cast("long")


def contig_stats(reference_lines: DataFrame, positioned: DataFrame | None = None) -> DataFrame:
    """Per contig: name, description, length and base counts by class."""
    headers, seq = genome_lines(reference_lines, positioned=positioned)
    sums = (
        seq.filter(F.col("contig_id").isNotNull())
        .groupBy("contig_id")
        .agg(
            F.sum("n").alias("length"),
            F.sum(_count("[^Aa]")).alias("a"),
            F.sum(_count("[^Cc]")).alias("c"),
            F.sum(_count("[^Gg]")).alias("g"),
            F.sum(_count("[^Tt]")).alias("t"),
            F.sum(_count("[^a-z]")).alias("soft_masked"),
        )
    )
    out = headers.join(sums, "contig_id", "left").select(
        "contig_id", "file_name", "rname", "description",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("length", "a", "c", "g", "t", "soft_masked")],
    )
    return out.withColumn("n", F.col("length") - F.col("a") - F.col("c") - F.col("g") - F.col("t"))


def scan_reference_contigs(reference_lines: DataFrame, positioned: DataFrame | None = None) -> DataFrame:
    """One row per contig: id in file order, name, description, length, ambiguous bases."""
    return contig_stats(reference_lines, positioned).select(
        "contig_id", "file_name", "rname", "description", "length", F.col("n").alias("n_bases")
    )


def contig_base_composition(reference_lines: DataFrame) -> DataFrame:
    """Per contig base counts, soft-masked share and GC fraction."""
    s = contig_stats(reference_lines)
    acgt = F.col("a") + F.col("c") + F.col("g") + F.col("t")
    return s.select(
        "contig_id", "rname", "a", "c", "g", "t", "n", "soft_masked",
        F.when(acgt > 0, (F.col("c") + F.col("g")) / acgt).alias("gc_fraction"),
    )


def validate_reference_fasta(reference_lines: DataFrame, positioned: DataFrame | None = None) -> DataFrame:
    """Structural problems of the FASTA, one row per (line, issue); none for a clean file."""
    headers, seq = genome_lines(reference_lines, positioned=positioned)
    lengths = seq.filter(F.col("contig_id").isNotNull()).groupBy("contig_id").agg(F.sum("n").alias("length"))
    blank = F.regexp_replace("line", BLANKS, "") == ""
    before = seq.filter(F.col("contig_id").isNull() & ~blank).select(
        "file_name", "line_no", F.lit("before_header").alias("issue")
    )
    bad_char = seq.filter(F.col("contig_id").isNotNull() & F.col("line").rlike(r"[^A-Za-z*\- \t\r]")).select(
        "file_name", "line_no", F.lit("bad_char").alias("issue")
    )
    h = headers.join(lengths, "contig_id", "left")
    empty_name = h.filter(F.col("rname") == "").select(
        "file_name", F.col("hdr_line").alias("line_no"), F.lit("empty_name").alias("issue")
    )
    dup = Window.partitionBy("rname").orderBy("file_name", "hdr_line")
    duplicate = h.withColumn("_k", F.row_number().over(dup)).filter("_k > 1").select(
        "file_name", F.col("hdr_line").alias("line_no"), F.lit("duplicate_name").alias("issue")
    )
    empty_contig = h.filter(F.coalesce("length", F.lit(0)) == 0).select(
        "file_name", F.col("hdr_line").alias("line_no"), F.lit("empty_contig").alias("issue")
    )
    return before.unionByName(bad_char).unionByName(empty_name).unionByName(duplicate).unionByName(empty_contig)


def tile_reference_contigs(reference_lines: DataFrame, stride: int = 1000, overlap: int = 600) -> DataFrame:
    """Overlapping normalised slices: tile t holds bases [t*stride, t*stride+stride+overlap)."""
    _, seq = genome_lines(reference_lines)
    return tiles_from_lines(seq, stride, overlap)


def tiles_from_lines(seq: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Assemble tiles from positioned sequence lines (see ``genome_lines``).

    Lines are first cut into chunks in one sweep each, so a contig on a single
    line takes time in proportion to its length.
    """
    bases = F.regexp_replace(F.upper(F.regexp_replace("line", BLANKS, "")), "[^ACGT]", "N")
    chunks = F.posexplode(F.regexp_extract_all(bases, F.lit(f".{{1,{stride}}}"), 0)).alias("_i", "b")
    lines = seq.filter(F.col("contig_id").isNotNull() & (F.col("n") > 0)).select("contig_id", "offset", chunks)
    lines = lines.select("contig_id", (F.col("offset") + F.col("_i") * stride).alias("offset"), F.length("b").cast("long").alias("n"), "b")
    t_min = F.greatest(F.lit(0).cast("long"), F.floor((F.col("offset") - overlap) / stride).cast("long"))
    t_max = F.floor((F.col("offset") + F.col("n") - 1) / stride).cast("long")
    pieces = spread(lines, "contig_id", "offset").select(
        "contig_id", "offset", "n", "b", F.explode(F.sequence(t_min, t_max)).alias("tile")
    )
    lo = F.greatest(F.col("offset"), F.col("tile") * stride)
    hi = F.least(F.col("offset") + F.col("n"), F.col("tile") * stride + stride + overlap)
    pieces = pieces.select(
        "contig_id", "tile", lo.alias("lo"), F.col("b").substr(lo - F.col("offset") + 1, hi - lo).alias("piece")
    )
    return pieces.groupBy("contig_id", "tile").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("lo", "piece"))), lambda x: x["piece"]), ""
        ).alias("seq")
    ).select("contig_id", "tile", (F.col("tile") * stride).alias("start"), "seq")
