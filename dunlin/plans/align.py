"""The alignment job: landed FASTQ lines and a genome index in, SAM records out.

Plan (every arrow is a DataFrame operator; exchanges sit on the keys named):

    lines --(file, record)--> records --(file, record)--> pairs --> prepared pairs
    prepared mates --> seeds --(seed)--> matches --(mate)--> candidates
    candidates --(contig, tile)--> windows --mapInPandas--> hits
    hits --(pair)--> placements --> rescue --(pair)--> placements --> best --> records

Prepared pairs and scored hits feed several branches, so both are
checkpointed into the shared checkpoint folder: the scoring kernel runs
once, and a lost executor is recovered from the checkpoint rather than by
re-running the whole chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.text import partner_file
from dunlin.operators import index as idx
from dunlin.operators import placement as pl
from dunlin.operators import reads, sam_records, scoring, seeding
from dunlin.operators.pairing import pair_mates_by_position
from dunlin.options import AlignOptions
from dunlin.session import cut_lineage, parts_for, spread
from dunlin.sources import fastq

ALIGNMENT_COLUMNS = sam_records.RECORD_COLUMNS
#: Up to so many files are named in the scan of the landed lines.
NAMED_FILES = 500


@dataclass
class AlignmentRun:
    """Intermediate tables of one alignment, for jobs that report on a stage."""

    prepared_pairs: DataFrame
    mates: DataFrame
    hits: DataFrame
    placements: DataFrame
    records: DataFrame | None = None


def lane_files(lanes: DataFrame) -> DataFrame:
    """Both FASTQ file names of every lane."""
    return lanes.select(F.col("r1_file").alias("file_name")).unionByName(
        lanes.select(partner_file(F.col("r1_file")).alias("file_name"))
    ).distinct()


def lane_pairs(fastq_lines: DataFrame, lanes: DataFrame, mode: str = "drop") -> DataFrame:
    """Positional read pairs of the given lanes, from validated records.

    Lines of other files are dropped before any shuffle.  The names of a few
    files go into the scan itself, which then skips most of the table; a long
    list is joined.
    """
    files = lane_files(lanes)
    names = [r["file_name"] for r in files.limit(NAMED_FILES + 1).collect()]
    few = len(names) <= NAMED_FILES
    lines = fastq_lines.where(F.col("file_name").isin(names)) if few else fastq_lines.join(files, "file_name", "left_semi")
    valid = fastq.validate_fastq_records(fastq.assemble_fastq_records(lines, parts_for(fastq_lines)), mode)
    return pair_mates_by_position(valid).join(lanes.select("r1_file"), "r1_file", "left_semi")


def score_hits(mates: DataFrame, genome: idx.GenomeIndex, opts: AlignOptions, lookup: DataFrame | None = None,
               traceback_all: bool = False) -> DataFrame:
    """Seed, vote and score: valid, distinct hits of every prepared mate."""
    seeds = seeding.extract_read_seeds(mates, opts.seed_len)
    lookup = lookup if lookup is not None else seeding.lookup_index(genome.seeds, opts.seed_cap)
    matches = seeding.match_seeds_one_mismatch(seeds, lookup, opts.seed_mismatches, opts.seed_len)
    cands = seeding.select_seed_candidates(matches, opts.effort)
    if opts.gapped:
        scored = scoring.score_gapped_candidates(cands, mates, genome.tiles, opts, traceback_below_min=traceback_all)
        scored = scored.filter(F.col("cigar").isNotNull()).drop("diagonal")
    else:
        scored = scoring.score_ungapped_candidates(cands, mates, genome.tiles, opts)
    return scoring.distinct_hits(scoring.filter_min_score(scored, opts.score_min))


def align_prepared(prepared_pairs: DataFrame, genome: idx.GenomeIndex, opts: AlignOptions = AlignOptions(),
                   checkpoint: bool = True, lookup: DataFrame | None = None) -> AlignmentRun:
    """Hits and pair placements (after one round of mate rescue) of prepared pairs."""
    opts.check()
    if checkpoint:
        prepared_pairs = spread(cut_lineage(prepared_pairs), "r1_file", "pair_id")
    mates = reads.mates_of(prepared_pairs)
    hits = score_hits(mates, genome, opts, lookup)
    if checkpoint:
        hits = cut_lineage(hits)
    placements = pl.resolve_mate_pairs(hits, opts.min_frag, opts.max_frag)
    if opts.rescue:
        rescued = pl.rescue_unaligned_mates(placements, hits, mates, genome.tiles, opts)
        hits = scoring.distinct_hits(hits.unionByName(pl.rescued_hits(rescued)))
        if checkpoint:
            hits = cut_lineage(hits)
        placements = pl.resolve_mate_pairs(hits, opts.min_frag, opts.max_frag)
    return AlignmentRun(prepared_pairs, mates, hits, placements)


def records_of(run: AlignmentRun, genome: idx.GenomeIndex, opts: AlignOptions = AlignOptions()) -> DataFrame:
    """SAM records of the best placement per pair or unpaired mate."""
    best = pl.report_placements(run.placements, 1, opts.score_min)
    return sam_records.build_sam_records(best, run.prepared_pairs, genome.contigs)


def align_lanes(fastq_lines: DataFrame, lanes: DataFrame, genome: idx.GenomeIndex,
                opts: AlignOptions = AlignOptions(), mode: str = "drop") -> AlignmentRun:
    """Align every prepared pair of ``lanes`` (resolved sample-sheet rows)."""
    pairs = lane_pairs(fastq_lines, lanes, mode)
    run = align_prepared(reads.prepare_pairs(pairs, lanes), genome, opts)
    run.records = records_of(run, genome, opts)
    return run


def align_read_pairs(fastq_lines: DataFrame, lanes: DataFrame, genome: idx.GenomeIndex,
                     opts: AlignOptions = AlignOptions(), mode: str = "drop") -> DataFrame:
    """One SAM-style record per mate of every prepared pair of ``lanes``."""
    return align_lanes(fastq_lines, lanes, genome, opts, mode).records.select(*ALIGNMENT_COLUMNS)
