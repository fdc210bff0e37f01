"""The genome seed index: every forward-strand position with its seed.

Each tile emits the positions it owns (``[start, start+stride)``), so every
position appears exactly once whatever the tiling, and no task ever holds
more than one tile.  Saved indexes carry their seed length and tile
geometry, and loading refuses other settings.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.seeding import seed_code
from dunlin.session import cut_lineage, spread
from dunlin.sources.genome import (
    genome_lines,
    position_lines,
    scan_reference_contigs,
    tiles_from_lines,
    validate_reference_fasta,
)


def build_seed_index(tiles: DataFrame, seed_len: int = 22, stride: int = 1000) -> DataFrame:
    """``seed, contig_id, start`` for every position whose seed holds no N."""
    n = F.least(F.lit(stride), F.length("seq") - seed_len + 1)
    positions = spread(tiles, "contig_id", "tile").select(
        "contig_id",
        "start",
        "seq",
        F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))).alias("i"),
    )
    seeds = positions.select(
        F.col("seq").substr(F.col("i") + 1, F.lit(seed_len)).alias("seed"),
        "contig_id",
        (F.col("start") + F.col("i")).alias("start"),
    )
    return seeds.filter(F.instr("seed", "N") == 0)


def seed_counts(seed_index: DataFrame) -> DataFrame:
    """Occurrences per distinct seed; the partial aggregate collapses repeats map-side."""
    return seed_index.groupBy("seed").agg(F.count(F.lit(1)).alias("occurrences"))


def counted_seeds(seed_index: DataFrame) -> DataFrame:
    """Index rows with their seed's packed code and occurrence count.

    A lookup with any frequency cap is then a filter, not a count per run.
    """
    coded = seed_index.withColumn("code", seed_code(F.col("seed")))
    counts = coded.groupBy("code").agg(F.count(F.lit(1)).alias("occurrences"))
    # Spark takes seeds for no larger than the tiles they are cut from, and would
    # gather the counts of a whole genome on the driver to broadcast them.
    return coded.join(counts.hint("merge"), "code").select("seed", "contig_id", "start", "code", "occurrences")


def cap_frequent_seeds(seed_index: DataFrame, cap: int = 1000) -> DataFrame:
    """Seeds at more than ``cap`` index positions, which lookups ignore."""
    return seed_counts(seed_index).filter(F.col("occurrences") > cap)


def seed_frequency_profile(seed_index: DataFrame) -> DataFrame:
    """Histogram: for each occurrence count, how many distinct seeds have it."""
    return seed_counts(seed_index).groupBy("occurrences").agg(
        F.count(F.lit(1)).alias("seeds"), (F.col("occurrences") * F.count(F.lit(1))).alias("positions")
    )


def approx_distinct_genome_seeds(seed_index: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact number of index rows and a HyperLogLog estimate of distinct seeds."""
    return seed_index.agg(
        F.count(F.lit(1)).alias("positions"),
        F.approx_count_distinct("seed", rsd).cast("double").alias("distinct_seeds"),
    )


def approx_frequent_genome_seeds(seed_index: DataFrame, cap: int = 1000) -> DataFrame:
    """Seeds at more than ``cap`` index positions.

    A saved index holds the count of each seed, so nothing is counted again.
    Otherwise seeds are counted by 64-bit hash.

    Counting hashes instead of seed strings shrinks the shuffle to eight
    bytes per distinct seed and task; a collision can only merge counts of
    two seeds, with negligible probability.  At most ``rows / cap`` hashes
    pass the cap -- a bound proven by counting -- so the frequent hashes are
    broadcast to recover their seed text.
    """
    if "occurrences" in seed_index.columns:
        return seed_index.where(F.col("occurrences") > cap).groupBy("seed").agg(F.max("occurrences").alias("est_occurrences"))
    h = seed_index.select(F.xxhash64("seed").alias("h"), "seed")
    frequent = h.groupBy("h").agg(F.count(F.lit(1)).alias("est_occurrences")).filter(
        F.col("est_occurrences") > cap
    )
    names = h.join(F.broadcast(frequent.select("h")), "h", "left_semi").dropDuplicates(["h"])
    return names.join(F.broadcast(frequent), "h").select("seed", F.col("est_occurrences").cast("long"))


class GenomeIndex:
    """Contigs, tiles and seed index built with one geometry."""

    def __init__(self, contigs: DataFrame, tiles: DataFrame, seeds: DataFrame, seed_len: int, stride: int,
                 overlap: int):
        self.contigs = contigs
        self.tiles = tiles
        self.seeds = seeds
        self.seed_len = seed_len
        self.stride = stride
        self.overlap = overlap

    @property
    def settings(self) -> dict:
        return {"seed_len": self.seed_len, "stride": self.stride, "overlap": self.overlap}


def build_genome_index(reference_lines: DataFrame, seed_len: int = 22, stride: int = 1000, overlap: int = 600,
                       validate: bool = True, checkpoint: bool = True) -> GenomeIndex:
    """Contigs, tiles and seed index of a FASTA; refuses a FASTA with structural problems.

    With ``checkpoint``, the positioned lines, the tiles and the contigs are
    checkpointed: validation, tiling and the contig scan share one pass over
    the FASTA, and every alignment stage reads finished tiles.
    """
    if overlap < seed_len - 1:
        raise ValueError("overlap must hold a whole seed")
    pos = position_lines(reference_lines)
    if checkpoint:
        pos = cut_lineage(pos)
    if validate:
        problem = validate_reference_fasta(reference_lines, pos).limit(1).collect()
        if problem:
            p = problem[0]
            raise ValueError(f"FASTA problem {p['issue']} at {p['file_name']}:{p['line_no']}")
    _, seq = genome_lines(reference_lines, positioned=pos)
    tiles = tiles_from_lines(seq, stride, overlap)
    contigs = scan_reference_contigs(reference_lines, pos)
    if checkpoint:
        tiles, contigs = cut_lineage(tiles), cut_lineage(contigs)
    return GenomeIndex(contigs, tiles, build_seed_index(tiles, seed_len, stride), seed_len, stride, overlap)


def save_index(index: GenomeIndex, path: str, mode: str = "errorifexists") -> None:
    """Write contigs, tiles and seed index as Parquet tables with their settings.

    The settings are written last, so a folder without them is an
    unfinished index and is never loaded.
    """
    index.contigs.write.mode(mode).parquet(os.path.join(path, "contigs"))
    index.tiles.repartition("contig_id", "tile").write.mode(mode).parquet(os.path.join(path, "tiles"))
    counted_seeds(index.seeds).write.mode(mode).parquet(os.path.join(path, "seed_index"))
    spark = index.seeds.sparkSession
    spark.createDataFrame([(json.dumps(index.settings),)], "settings string").coalesce(1).write.mode(mode).text(
        os.path.join(path, "settings")
    )


def load_index(spark: SparkSession, path: str, seed_len: int = 22, stride: int = 1000,
               overlap: int = 600) -> GenomeIndex:
    """Load a saved index, rejecting one built with other settings."""
    rows = spark.read.text(os.path.join(path, "settings")).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} holds no finished index")
    saved = json.loads(rows[0][0])
    wanted = {"seed_len": seed_len, "stride": stride, "overlap": overlap}
    if saved != wanted:
        raise ValueError(f"index at {path} was built with {saved}, not {wanted}")
    return GenomeIndex(
        spark.read.parquet(os.path.join(path, "contigs")),
        spark.read.parquet(os.path.join(path, "tiles")),
        spark.read.parquet(os.path.join(path, "seed_index")),
        seed_len, stride, overlap,
    )


def input_fingerprint(df: DataFrame, settings: dict) -> str:
    """Hash of the files behind ``df`` (path, size, modification time) and ``settings``."""
    import hashlib

    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [json.dumps(settings, sort_keys=True)]
    for f in sorted(df.inputFiles()):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def load_or_build_index(reference_lines: DataFrame, folder: str, seed_len: int = 22, stride: int = 1000,
                        overlap: int = 600, rebuild: bool = False) -> GenomeIndex:
    """The saved index of this FASTA and geometry under ``folder``, built and saved on first use.

    The index folder is named by ``input_fingerprint``: a changed FASTA file
    or other settings give another folder, never a stale index.  An index
    whose settings file is missing (an interrupted save) is rebuilt in a
    fresh folder.  ``rebuild`` builds a new index even when one is saved.
    """
    import uuid

    from dunlin.session import path_exists

    spark = reference_lines.sparkSession
    settings = {"seed_len": seed_len, "stride": stride, "overlap": overlap}
    key = input_fingerprint(reference_lines, settings)
    done = os.path.join(folder, key, "ready")
    if not rebuild and path_exists(spark, done):
        target = spark.read.text(done).collect()[0][0]
        return load_index(spark, target, seed_len, stride, overlap)
    target = os.path.join(folder, key, uuid.uuid4().hex)
    built = build_genome_index(reference_lines, seed_len, stride, overlap)
    save_index(built, target)
    spark.createDataFrame([(target,)], "path string").coalesce(1).write.mode("overwrite").text(done)
    return load_index(spark, target, seed_len, stride, overlap)
