"""Reports over SAM output of earlier runs: flags, rates, insert sizes, MAPQ.

All reports read record lines once per run (identical record text
repeated by a retried task counts once) and aggregate by run, so each is a
single partial aggregation plus a small final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.sources.sam import distinct_sam_lines, first_shard_header, run_records


def _bit(b: int) -> F.Column:
    return (F.col("flag").bitwiseAND(b)) != 0


def primary_records(sam_lines: DataFrame) -> DataFrame:
    return run_records(sam_lines).filter(~_bit(256))


def sam_flag_summary(sam_lines: DataFrame) -> DataFrame:
    """Per run: records, secondary, primary, mapped, paired, proper, singletons and more."""
    r = run_records(sam_lines)
    prim = ~_bit(256)
    both = prim & _bit(1) & ~_bit(4) & ~_bit(8)

    def n(cond):
        return F.count(F.when(cond, 1))

    return r.groupBy("run").agg(
        F.count(F.lit(1)).alias("records"),
        n(_bit(256)).alias("secondary"),
        n(prim).alias("primary"),
        n(prim & ~_bit(4)).alias("mapped"),
        n(prim & _bit(1)).alias("paired"),
        n(prim & _bit(2) & ~_bit(4)).alias("proper"),
        n(both).alias("both_mapped"),
        n(prim & _bit(1) & ~_bit(4) & _bit(8)).alias("singletons"),
        n(both & F.col("rnext").isNotNull() & (F.col("rnext") != "=")).alias("other_contig"),
        n(prim & _bit(64)).alias("read1"),
        n(prim & _bit(128)).alias("read2"),
    )


def header_fields(line: F.Column) -> F.Column:
    """Header line fields after the record type, as a map from tag to value."""
    parts = F.slice(F.split(line, "\t"), 2, 1 << 20)
    return F.map_from_entries(
        F.transform(
            F.filter(parts, lambda p: F.instr(p, ":") > 0),
            lambda p: F.struct(F.substring_index(p, ":", 1).alias("k"), F.substring(p, 4, 1 << 30).alias("v")),
        )
    )


def alignment_summary_by_read_group(sam_lines: DataFrame) -> DataFrame:
    """Per run and read group: primary records, mapped, proper, rate and header sample."""
    r = primary_records(sam_lines).withColumn("read_group", F.col("tags").getItem("RG:Z"))
    per = r.groupBy("run", "read_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~_bit(4), 1)).alias("mapped"),
        F.count(F.when(_bit(2) & ~_bit(4), 1)).alias("proper"),
    )
    rg = first_shard_header(sam_lines).filter(F.col("line").startswith("@RG\t"))
    # Only the first @RG line per (run, ID) speaks for the read group.
    rg = rg.select("run", "line_no", header_fields(F.col("line")).alias("m")).select(
        "run", "line_no", F.col("m").getItem("ID").alias("read_group"), F.col("m").getItem("SM").alias("sample")
    )
    w = Window.partitionBy("run", "read_group").orderBy("line_no")
    rg = rg.filter(F.col("read_group").isNotNull()).withColumn("_k", F.row_number().over(w)).filter("_k = 1")
    return per.join(rg.select("run", "read_group", "sample"), ["run", "read_group"], "left").select(
        "run", "read_group", "sample", "records", "mapped", "proper",
        (F.col("mapped") / F.col("records")).alias("mapped_rate"),
    )


def proper_insert_sizes(sam_lines: DataFrame) -> DataFrame:
    """tlen of primary, properly paired, aligned records with tlen > 0 (one per pair)."""
    return primary_records(sam_lines).filter(_bit(2) & ~_bit(4) & (F.col("tlen") > 0)).select("run", "tlen")


def insert_size_distribution(sam_lines: DataFrame) -> DataFrame:
    """Fragment length histogram of properly paired alignments per run."""
    return proper_insert_sizes(sam_lines).groupBy("run", "tlen").agg(F.count(F.lit(1)).alias("pairs"))


def approx_insert_size_quantiles(sam_lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate tlen quantiles per run (rank error about 1/accuracy) and exact count."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    pop = proper_insert_sizes(sam_lines)
    agg = pop.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("tlen", qs, accuracy).alias("q")
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("run", "n", *[F.get("q", i).cast("long").alias(nm) for i, nm in enumerate(names)])


# DuckDB SQL over ``sam_lines``: record fields of every distinct record line
# of a run, the population the run reports below start from.
SAM_RUN_RECORDS_SQL = """
WITH rec AS (
  SELECT DISTINCT split_part(file_name, '/', 2) AS run, line FROM sam_lines WHERE NOT starts_with(line, '@')
)
SELECT run, CAST(split_part(line, chr(9), 2) AS INTEGER) AS flag, nullif(split_part(line, chr(9), 3), '*') AS rname,
       nullif(split_part(line, chr(9), 7), '*') AS rnext, CAST(split_part(line, chr(9), 9) AS BIGINT) AS tlen
FROM rec
"""

# DuckDB SQL: flag classes per run.
FLAG_SUMMARY_SQL = f"""
WITH f AS ({SAM_RUN_RECORDS_SQL}), p AS (SELECT *, flag & 256 = 0 AS prim FROM f)
SELECT run, count(*) AS records,
       count(*) FILTER (WHERE NOT prim) AS secondary,
       count(*) FILTER (WHERE prim) AS "primary",
       count(*) FILTER (WHERE prim AND flag & 4 = 0) AS mapped,
       count(*) FILTER (WHERE prim AND flag & 1 <> 0) AS paired,
       count(*) FILTER (WHERE prim AND flag & 2 <> 0 AND flag & 4 = 0) AS proper,
       count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0) AS both_mapped,
       count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 <> 0) AS singletons,
       count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0
                        AND rnext IS NOT NULL AND rnext <> '=') AS other_contig,
       count(*) FILTER (WHERE prim AND flag & 64 <> 0) AS read1,
       count(*) FILTER (WHERE prim AND flag & 128 <> 0) AS read2
FROM p GROUP BY run
"""

# DuckDB SQL: fragment lengths of properly paired primary records per run.
INSERT_SIZE_HISTOGRAM_SQL = f"""
SELECT run, tlen, count(*) AS pairs FROM ({SAM_RUN_RECORDS_SQL})
WHERE flag & 256 = 0 AND flag & 2 <> 0 AND flag & 4 = 0 AND tlen > 0 GROUP BY 1, 2
"""

# DuckDB SQL: pairs whose mates aligned to two contigs, counted through mate 1.
DISCORDANT_CONTIG_PAIRS_SQL = f"""
SELECT run, rname, rnext, count(*) AS pairs FROM ({SAM_RUN_RECORDS_SQL})
WHERE flag & 256 = 0 AND flag & 1 <> 0 AND flag & 64 <> 0 AND flag & 4 = 0 AND flag & 8 = 0
  AND rnext IS NOT NULL AND rnext <> '=' GROUP BY 1, 2, 3
"""


# DuckDB SQL over ``sam_lines``: MAPQ histogram of aligned primary records per
# run, a record line repeated within a run counted once.
MAPQ_HISTOGRAM_SQL = """
WITH rec AS (
  SELECT DISTINCT split_part(file_name, '/', 2) AS run, line FROM sam_lines WHERE NOT starts_with(line, '@')
), f AS (
  SELECT run, CAST(split_part(line, chr(9), 2) AS INTEGER) AS flag,
         CAST(split_part(line, chr(9), 5) AS INTEGER) AS mapq FROM rec
)
SELECT run, mapq, count(*) AS records FROM f WHERE flag & 256 = 0 AND flag & 4 = 0 GROUP BY 1, 2
"""


def mapq_histogram(sam_lines: DataFrame) -> DataFrame:
    """Per run and MAPQ: aligned primary records with that MAPQ."""
    return (
        primary_records(sam_lines).filter(~_bit(4)).groupBy("run", "mapq").agg(F.count(F.lit(1)).alias("records"))
    )


def reads_per_contig(sam_lines: DataFrame) -> DataFrame:
    """Per run and contig: aligned and placed-but-unaligned primary records; empty contigs show 0."""
    sq = first_shard_header(sam_lines).filter(F.col("line").startswith("@SQ\t"))
    sq = sq.select("run", header_fields(F.col("line")).alias("m")).select(
        "run", F.col("m").getItem("SN").alias("rname"), F.col("m").getItem("LN").cast("long").alias("length")
    ).dropDuplicates(["run", "rname"])
    r = primary_records(sam_lines)
    counts = r.groupBy("run", "rname").agg(
        F.count(F.when(~_bit(4), 1)).alias("mapped"),
        F.count(F.when(_bit(4), 1)).alias("placed_unmapped"),
    )
    on_contigs = sq.join(counts.filter(F.col("rname").isNotNull()), ["run", "rname"], "left").select(
        "run", "rname", "length",
        F.coalesce("mapped", F.lit(0)).alias("mapped"),
        F.coalesce("placed_unmapped", F.lit(0)).alias("placed_unmapped"),
    )
    unplaced = counts.filter(F.col("rname").isNull()).select(
        "run", "rname", F.lit(None).cast("long").alias("length"), F.lit(0).cast("long").alias("mapped"),
        (F.col("mapped") + F.col("placed_unmapped")).alias("placed_unmapped"),
    )
    return on_contigs.unionByName(unplaced)


def multi_mapped_pairs(sam_lines: DataFrame) -> DataFrame:
    """Per run and qname: records with an equally good alternative and secondary records."""
    r = run_records(sam_lines)
    as_ = F.col("tags").getItem("AS:i").cast("long")
    xs = F.col("tags").getItem("XS:i").cast("long")
    amb = ~_bit(256) & ~_bit(4) & as_.isNotNull() & xs.isNotNull() & (xs >= as_)
    out = r.groupBy("run", "qname").agg(
        F.count(F.when(amb, 1)).alias("ambiguous"), F.count(F.when(_bit(256), 1)).alias("secondary")
    )
    return out.filter((F.col("ambiguous") > 0) | (F.col("secondary") > 0))


def discordant_contig_pairs(sam_lines: DataFrame) -> DataFrame:
    """Per run and contig pair: pairs whose mates aligned to different contigs (via mate 1)."""
    r = primary_records(sam_lines).filter(
        _bit(1) & _bit(64) & ~_bit(4) & ~_bit(8) & F.col("rnext").isNotNull() & (F.col("rnext") != "=")
    )
    return r.groupBy("run", "rname", "rnext").agg(F.count(F.lit(1)).alias("pairs"))


def drop_unaligned_records(sam_lines: DataFrame) -> DataFrame:
    """Record lines whose flag lacks bit 4, each kept as often as it was written."""
    from dunlin.sources.sam import parse_sam_lines

    return parse_sam_lines(sam_lines).filter(~_bit(4)).select("file_name", "line_no", "qname", "flag")


def unaligned_pairs_to_fastq(sam_lines: DataFrame) -> DataFrame:
    """FASTQ records of pairs whose two mates are both unaligned, per run."""
    r = primary_records(sam_lines).filter(_bit(4) & (_bit(64) | _bit(128)))
    r = r.withColumn("mate", F.when(_bit(64), F.lit(1)).otherwise(F.lit(2)))
    first = r.groupBy("run", "qname", "mate").agg(
        F.min(F.struct("file_name", "line_no", "seq", "qual")).alias("rec")
    )
    both = first.groupBy("run", "qname").agg(F.count(F.lit(1)).alias("_m")).filter("_m = 2").drop("_m")
    return first.join(both, ["run", "qname"], "left_semi").select(
        "run", "qname", "mate",
        F.concat(F.lit("@"), F.col("qname"), F.lit("/"), F.col("mate").cast("string")).alias("name"),
        F.coalesce("rec.seq", F.lit("")).alias("seq"),
        F.coalesce("rec.qual", F.lit("")).alias("qual"),
    )


def merged_sam_lines(sam_lines: DataFrame) -> DataFrame:
    """Per run: first shard's header lines, then every record line in shard and line order.

    Returns ``run, shard_rank, line_no_in, is_header, line`` sorted keys; the
    merged file numbering is assigned by ``merge_sam_shards``.
    """
    lines = distinct_sam_lines(sam_lines)
    first = lines.groupBy("run").agg(F.min("file_name").alias("_first"))
    tagged = lines.join(first, "run")
    is_hdr = F.col("line").startswith("@")
    keep = tagged.filter(~is_hdr | (F.col("file_name") == F.col("_first")))
    return keep.select(
        "run", "file_name", "line_no", "line", F.when(is_hdr, F.lit(0)).otherwise(F.lit(1)).alias("part")
    )


def merge_sam_shards(sam_lines: DataFrame) -> DataFrame:
    """Per run: the merged SAM file's lines numbered from 0 (header of the first shard first)."""
    from dunlin.functions.ordinal import dense_ordinal

    m = merged_sam_lines(sam_lines)
    return dense_ordinal(m, ["run"], ["part", "file_name"], "line_no").select(
        "run", F.col("ord").alias("line_no"), "line"
    )
