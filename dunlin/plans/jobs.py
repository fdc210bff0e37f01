"""Runnable jobs: each reads the landed tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables ``fastq_lines``, ``sample_sheet``, ``reference_lines`` and
``sam_lines``.  The operators they compose live in ``dunlin.sources``,
``dunlin.operators`` and ``dunlin.plans``; jobs only wire inputs to them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import index as idx
from dunlin.operators import pairing
from dunlin.operators import placement as pl
from dunlin.operators import reads as rd
from dunlin.operators import sam_records as sr
from dunlin.operators import scoring as sc
from dunlin.operators import seeding as sd
from dunlin.options import AlignOptions
from dunlin.plans import align as al
from dunlin.plans import iterative as it
from dunlin.plans import read_qc as qc
from dunlin.plans import lane_files, lane_rates, pileup, realignment, run_files, sam_files, shards
from dunlin.plans import sam_reports as rep
from dunlin.plans import sheet_runs as runs
from dunlin.session import checkpoint_dir, cut_lineage, parts_for, path_exists, read_table, spread
from dunlin.sinks.text_files import write_named_files
from dunlin.streaming import landing as stream
from dunlin.sources import fastq, genome, sample_sheet


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _new_table(spark, name):
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _saved(spark, lines, name, out=None, overwrite=False):
    """Write numbered lines to the text files they name in ``file`` and return them as written.

    Files go below ``out``, which must not exist unless ``overwrite`` is set,
    or a new folder for ``name`` beside the checkpoints.
    """
    if out and not overwrite and path_exists(spark, out):
        raise FileExistsError(f"{out} exists")
    lines = cut_lineage(lines)
    write_named_files(lines, out or _new_table(spark, name), overwrite=overwrite)
    return lines.drop("file")


# ---- FASTQ lines, records and pairs -------------------------------------------------------------

def load_fastq_lines(spark, data_dir):
    return fastq.load_fastq_lines(_t(spark, data_dir, "fastq_lines"))


def records(spark, data_dir):
    return fastq.assemble_fastq_records(_t(spark, data_dir, "fastq_lines"))


def assemble_fastq_records(spark, data_dir):
    return records(spark, data_dir)


def validate_fastq_records(spark, data_dir, mode="keep", quarantine=None):
    """Records by ``mode``; drop writes the bad ones to the table ``quarantine``."""
    if mode == "drop":
        fastq.quarantined_records(records(spark, data_dir)).write.parquet(quarantine or _new_table(spark, "quarantine"))
    return fastq.validate_fastq_records(records(spark, data_dir), mode)


def valid_records(spark, data_dir):
    return fastq.validate_fastq_records(records(spark, data_dir), "drop")


def check_fastq_file_integrity(spark, data_dir):
    return fastq.check_fastq_file_integrity(_t(spark, data_dir, "fastq_lines"))


def read_length_distribution(spark, data_dir):
    return fastq.read_length_distribution(valid_records(spark, data_dir))


def pair_mates_by_position(spark, data_dir):
    return pairing.pair_mates_by_position(valid_records(spark, data_dir))


def pair_mates_strict(spark, data_dir, rejected=None):
    """Pairs of balanced file pairs; the others go to the table ``rejected`` with both record counts."""
    lines = _t(spark, data_dir, "fastq_lines")
    recs = fastq.assemble_fastq_records(lines)
    balance = cut_lineage(pairing.file_pair_balance(recs, fastq.check_fastq_file_integrity(lines)))
    pairing.rejected_file_pairs(balance).write.parquet(rejected or _new_table(spark, "rejected"))
    return pairing.pair_mates_strict(fastq.validate_fastq_records(recs, "drop"), balance)


def rejected_file_pairs(spark, data_dir):
    lines = _t(spark, data_dir, "fastq_lines")
    recs = fastq.assemble_fastq_records(lines)
    return pairing.rejected_file_pairs(pairing.file_pair_balance(recs, fastq.check_fastq_file_integrity(lines)))


def split_pair_mates(spark, data_dir):
    return pairing.split_pair_mates(pair_mates_by_position(spark, data_dir))


def repartition_read_pairs(spark, data_dir, n=0):
    return pairing.repartition_read_pairs(pair_mates_by_position(spark, data_dir), n)


def detect_mispaired_files(spark, data_dir):
    return pairing.detect_mispaired_files(pair_mates_by_position(spark, data_dir))


# ---- sample sheet ------------------------------------------------------------------------------

def landed_files(spark, data_dir):
    return _t(spark, data_dir, "fastq_lines").select("file_name").distinct()


def resolve_sample_sheet(spark, data_dir):
    return sample_sheet.resolve_sample_sheet(_t(spark, data_dir, "sample_sheet"))


def validate_sample_sheet(spark, data_dir):
    return sample_sheet.validate_sample_sheet(_t(spark, data_dir, "sample_sheet"), landed_files(spark, data_dir))


# ---- genome -------------------------------------------------------------------------------------

def scan_reference_contigs(spark, data_dir):
    return genome.scan_reference_contigs(_t(spark, data_dir, "reference_lines"))


def validate_reference_fasta(spark, data_dir):
    return genome.validate_reference_fasta(_t(spark, data_dir, "reference_lines"))


def tile_reference_contigs(spark, data_dir, stride=1000, overlap=600):
    return genome.tile_reference_contigs(_t(spark, data_dir, "reference_lines"), stride, overlap)


def contig_base_composition(spark, data_dir):
    return genome.contig_base_composition(_t(spark, data_dir, "reference_lines"))


def seed_index(spark, data_dir, seed_len=22, stride=1000, overlap=600):
    """Seed index rows of the landed FASTA, from its saved index (built on first use)."""
    g = genome_index(spark, data_dir, AlignOptions(seed_len=seed_len, stride=stride, overlap=overlap))
    return g.seeds.select("seed", "contig_id", "start")


def build_seed_index(spark, data_dir):
    tiles = genome.tile_reference_contigs(_t(spark, data_dir, "reference_lines"))
    return idx.build_seed_index(tiles)


def cap_frequent_seeds(spark, data_dir, cap=1000):
    return idx.cap_frequent_seeds(seed_index(spark, data_dir), cap)


def seed_frequency_profile(spark, data_dir):
    return idx.seed_frequency_profile(seed_index(spark, data_dir))


def approx_distinct_genome_seeds(spark, data_dir):
    return idx.approx_distinct_genome_seeds(seed_index(spark, data_dir))


# ---- SAM output of earlier runs ---------------------------------------------------------------------

def _sam(spark, data_dir):
    return _t(spark, data_dir, "sam_lines")


def parse_sam_lines(spark, data_dir):
    from dunlin.sources.sam import parse_sam_lines as parse

    return parse(_sam(spark, data_dir))


def sam_flag_summary(spark, data_dir):
    return rep.sam_flag_summary(_sam(spark, data_dir))


def alignment_summary_by_read_group(spark, data_dir):
    return rep.alignment_summary_by_read_group(_sam(spark, data_dir))


def insert_size_distribution(spark, data_dir):
    return rep.insert_size_distribution(_sam(spark, data_dir))


def approx_insert_size_quantiles(spark, data_dir):
    return rep.approx_insert_size_quantiles(_sam(spark, data_dir))


def mapq_histogram(spark, data_dir):
    return rep.mapq_histogram(_sam(spark, data_dir))


def reads_per_contig(spark, data_dir):
    return rep.reads_per_contig(_sam(spark, data_dir))


def multi_mapped_pairs(spark, data_dir):
    return rep.multi_mapped_pairs(_sam(spark, data_dir))


def discordant_contig_pairs(spark, data_dir):
    return rep.discordant_contig_pairs(_sam(spark, data_dir))


def drop_unaligned_records(spark, data_dir):
    return rep.drop_unaligned_records(_sam(spark, data_dir))


def unaligned_pairs_to_fastq(spark, data_dir, out=None, overwrite=False):
    """Reads of pairs that never aligned, also written as two FASTQ files a run."""
    reads = cut_lineage(rep.unaligned_pairs_to_fastq(_sam(spark, data_dir)))
    _saved(spark, run_files.fastq_file_lines(reads), "unaligned", out, overwrite)
    return reads


def merge_sam_shards(spark, data_dir, out=None, overwrite=False):
    """Merged lines of each run, also written as one SAM file a run."""
    return _saved(spark, run_files.sam_file_lines(rep.merge_sam_shards(_sam(spark, data_dir))), "merged", out, overwrite)


def sort_runs_by_coordinate(spark, data_dir, out=None, overwrite=False):
    """Lines of each run sorted by genome position, also written as one SAM file a run."""
    return _saved(spark, run_files.sam_file_lines(run_files.sort_runs_by_coordinate(_sam(spark, data_dir))), "sorted", out, overwrite)


def mark_duplicate_pairs(spark, data_dir, out=None, overwrite=False):
    """Copies of every aligned pair; each run is also written as a SAM file with duplicates flagged."""
    sam = _sam(spark, data_dir)
    marked = cut_lineage(run_files.mark_duplicate_pairs(sam))
    _saved(spark, run_files.sam_file_lines(run_files.lines_with_copies_marked(sam, marked)), "marked", out, overwrite)
    return marked


def genome_coverage_depth(spark, data_dir):
    return pileup.genome_coverage_depth(_sam(spark, data_dir))


def count_alleles_at_variant_sites(spark, data_dir):
    return pileup.count_alleles_at_variant_sites(_sam(spark, data_dir), _t(spark, data_dir, "reference_lines"))


# ---- reads prepared for alignment ------------------------------------------------------------------

def lanes(spark, data_dir):
    return sample_sheet.resolve_sample_sheet(_t(spark, data_dir, "sample_sheet"))


def usable_lanes(spark, data_dir):
    return sample_sheet.usable_lanes(_t(spark, data_dir, "sample_sheet"), landed_files(spark, data_dir))


def trim_read_ends(spark, data_dir):
    return rd.trim_read_ends(split_pair_mates(spark, data_dir), lanes(spark, data_dir))


def decode_phred_qualities(spark, data_dir, offset=33):
    return rd.decode_phred_qualities(split_pair_mates(spark, data_dir), offset)


def convert_solexa_qualities(spark, data_dir):
    return rd.convert_solexa_qualities(split_pair_mates(spark, data_dir), lanes(spark, data_dir))


def normalize_qualities_by_sheet(spark, data_dir):
    return rd.normalize_qualities_by_sheet(split_pair_mates(spark, data_dir), lanes(spark, data_dir))


def prepared_mates(spark, data_dir):
    return rd.prepare_mates(split_pair_mates(spark, data_dir), lanes(spark, data_dir))


def extract_read_seeds(spark, data_dir, seed_len=22):
    return sd.extract_read_seeds(prepared_mates(spark, data_dir), seed_len)


def min_score_thresholds(spark, data_dir, func="L,-0.6,-0.6"):
    return sc.min_score_thresholds(prepared_mates(spark, data_dir), func)


# ---- genome index and seed matching ---------------------------------------------------------------

def genome_index(spark, data_dir, opts: AlignOptions = AlignOptions(), rebuild: bool = False):
    """Load the saved index of the landed FASTA, building and saving it on first use."""
    return idx.load_or_build_index(_t(spark, data_dir, "reference_lines"), os.path.join(checkpoint_dir(spark), "index"),
                                   opts.seed_len, opts.stride, opts.overlap, rebuild=rebuild)


def build_reference_index(spark, data_dir, out_dir=None):
    """Build and save the index alignment jobs load; per-contig tile and seed counts of the saved tables.

    Without ``out_dir`` the index goes where ``genome_index`` looks for it.
    """
    if out_dir is None:
        loaded = genome_index(spark, data_dir, rebuild=True)
    else:
        idx.save_index(idx.build_genome_index(_t(spark, data_dir, "reference_lines")), out_dir)
        loaded = idx.load_index(spark, out_dir)
    tiles = loaded.tiles.groupBy("contig_id").agg(F.count(F.lit(1)).alias("tiles"))
    seeds = loaded.seeds.groupBy("contig_id").agg(F.count(F.lit(1)).alias("seeds"))
    return loaded.contigs.select("contig_id", "rname", "length").join(tiles, "contig_id", "left").join(
        seeds, "contig_id", "left"
    ).select("contig_id", "rname", "length", F.coalesce("tiles", F.lit(0)).alias("tiles"),
             F.coalesce("seeds", F.lit(0)).alias("seeds"))


def save_and_load_index(spark, data_dir, out_dir=None):
    g = idx.build_genome_index(_t(spark, data_dir, "reference_lines"))
    path = out_dir or os.path.join(checkpoint_dir(spark), f"index-{uuid.uuid4().hex}")
    idx.save_index(g, path)
    return idx.load_index(spark, path).seeds.select("seed", "contig_id", "start")


def _stage_inputs(spark, data_dir, opts: AlignOptions = AlignOptions()):
    """Saved genome index and the prepared mates, materialised once for every stage reading them."""
    mates = spread(cut_lineage(prepared_mates(spark, data_dir)), "r1_file", "pair_id", "mate")
    return genome_index(spark, data_dir, opts), mates


def match_seeds_exact(spark, data_dir):
    g, mates = _stage_inputs(spark, data_dir)
    return sd.match_seeds_exact(sd.extract_read_seeds(mates), g.seeds)


def match_seeds_one_mismatch(spark, data_dir):
    g, mates = _stage_inputs(spark, data_dir)
    return sd.match_seeds_one_mismatch(sd.extract_read_seeds(mates), g.seeds, 1)


def _candidates(spark, data_dir, effort=15, cap=1000):
    g, mates = _stage_inputs(spark, data_dir)
    lookup = sd.lookup_index(g.seeds, cap)
    cands = sd.select_seed_candidates(sd.match_seeds_exact(sd.extract_read_seeds(mates), lookup), effort)
    return g, mates, cands


def select_seed_candidates(spark, data_dir, effort=15, cap=1000):
    return _candidates(spark, data_dir, effort, cap)[2]


def score_ungapped_candidates(spark, data_dir):
    g, mates, cands = _candidates(spark, data_dir)
    return sc.score_ungapped_candidates(cands, mates, g.tiles, AlignOptions())


def score_gapped_candidates(spark, data_dir):
    g, mates, cands = _candidates(spark, data_dir)
    return sc.score_gapped_candidates(cands, mates, g.tiles, AlignOptions())


def filter_min_score(spark, data_dir):
    return sc.filter_min_score(score_ungapped_candidates(spark, data_dir))


def _run(spark, data_dir, opts: AlignOptions = AlignOptions(), lanes_df=None):
    g = genome_index(spark, data_dir, opts)
    ln = lanes_df if lanes_df is not None else lanes(spark, data_dir)
    return al.align_lanes(_t(spark, data_dir, "fastq_lines"), ln, g, opts), g


def resolve_mate_pairs(spark, data_dir):
    hits = cut_lineage(sc.distinct_hits(filter_min_score(spark, data_dir)))
    return pl.resolve_mate_pairs(hits).select(*pl.PLACEMENT_COLUMNS)


def rescue_unaligned_mates(spark, data_dir):
    opts = AlignOptions(gapped=False, rescue=False)
    run, g = _run(spark, data_dir, opts)
    res = pl.rescue_unaligned_mates(run.placements, run.hits, run.mates, g.tiles, opts)
    return res.select("r1_file", "pair_id", "anchor_mate", "contig_id", "anchor_start", "anchor_reverse", "start",
                      "score", "cigar", "md")


#: Placements of the seeds' own diagonals, without gaps or mate rescue.
UNGAPPED = AlignOptions(gapped=False, rescue=False)


def compute_mapping_quality(spark, data_dir):
    run, _ = _run(spark, data_dir, UNGAPPED)
    return pl.compute_mapping_quality(run.placements)


def report_best_placement(spark, data_dir):
    run, _ = _run(spark, data_dir, UNGAPPED)
    return pl.report_placements(run.placements, 1).select(*pl.REPORT_COLUMNS)


def report_top_k_placements(spark, data_dir, k=3):
    run, _ = _run(spark, data_dir, UNGAPPED.with_(effort=max(15, k)))
    return pl.report_placements(run.placements, k).select(*pl.REPORT_COLUMNS)


def report_all_placements(spark, data_dir):
    run, _ = _run(spark, data_dir, UNGAPPED.with_(effort=None, seed_cap=None))
    return pl.report_placements(run.placements, None).select(*pl.REPORT_COLUMNS)


def build_sam_records(spark, data_dir):
    run, _ = _run(spark, data_dir, UNGAPPED)
    return run.records.select(*sr.RECORD_COLUMNS)


def align_read_pairs(spark, data_dir):
    """The flagship: every prepared pair of every sheet lane aligned, one record per mate."""
    run, _ = _run(spark, data_dir)
    return run.records.select(*sr.RECORD_COLUMNS)


def restore_input_order(spark, data_dir):
    return sr.restore_input_order(build_sam_records(spark, data_dir)).select("r1_file", "pair_id", "mate", "ord")


def build_sam_header(spark, data_dir, no_hd=False, no_sq=False):
    return sr.sam_header(scan_reference_contigs(spark, data_dir), no_hd, no_sq)


def tag_read_group(spark, data_dir):
    return sr.tag_read_group(lanes(spark, data_dir))


# ---- read quality control ---------------------------------------------------------------------------

def cycle_quality_profile(spark, data_dir):
    return qc.cycle_quality_profile(normalize_qualities_by_sheet(spark, data_dir))


def base_composition_by_cycle(spark, data_dir):
    return qc.base_composition_by_cycle(normalize_qualities_by_sheet(spark, data_dir))


def approx_frequent_read_seeds(spark, data_dir):
    return qc.approx_frequent_read_seeds(cut_lineage(extract_read_seeds(spark, data_dir)))


def approx_frequent_genome_seeds(spark, data_dir, cap=1000):
    return idx.approx_frequent_genome_seeds(genome_index(spark, data_dir).seeds, cap)


# ---- shards -----------------------------------------------------------------------------------------

def write_sam_shards(spark, data_dir, n=4, out=None, overwrite=False):
    """Lines of up to ``n`` shards a run, also written as one SAM file each."""
    merged = cut_lineage(rep.merge_sam_shards(_sam(spark, data_dir)))
    lines = shards.shard_sam_run_lines(merged, n)
    return _saved(spark, lines.withColumn("file", F.format_string("%s/%s-%05d.sam", "run", "run", "shard")), "shards", out, overwrite)


def stage_fastq_shards(spark, data_dir, n=8, out=None, overwrite=False):
    """Lines of ``n`` shards of read pairs, also written as one FASTQ file for each shard and mate."""
    parts = parts_for(_t(spark, data_dir, "fastq_lines"))
    lines = shards.stage_fastq_shards(pair_mates_by_position(spark, data_dir), n, parts)
    return _saved(spark, lines.withColumn("file", F.format_string("reads_R%d_%05d.fastq", "mate", "shard")), "staged", out, overwrite)


# ---- whole alignment jobs ---------------------------------------------------------------------------

def _sheet_inputs(spark, data_dir):
    return _t(spark, data_dir, "fastq_lines"), _t(spark, data_dir, "sample_sheet"), genome_index(spark, data_dir)


def align_sample_sheet(spark, data_dir, table=None):
    """Align all usable lanes into a table partitioned by sample, with its ledger of lanes and rejected sheet rows."""
    fq, sheet, g = _sheet_inputs(spark, data_dir)
    table = table or _new_table(spark, "lanes")
    runs.sync_sample_sheet(fq, sheet, g, table, lanes_per_commit=64)
    return runs.read_lane_table(spark, table)


def resume_interrupted_alignment(spark, data_dir, table=None, lanes_per_commit=2):
    """Run the sheet alignment, stop it after one commit, restart it and return the finished table."""
    fq, sheet, g = _sheet_inputs(spark, data_dir)
    table = table or _new_table(spark, "lanes")
    runs.sync_sample_sheet(fq, sheet, g, table, lanes_per_commit=lanes_per_commit, max_commits=1)
    runs.sync_sample_sheet(fq, sheet, g, table, lanes_per_commit=lanes_per_commit)
    return runs.read_lane_table(spark, table)


def upsert_rerun_alignments(spark, data_dir, table=None):
    """Align the sheet as submitted up to its median submission time, then apply the later rows."""
    fq, sheet, g = _sheet_inputs(spark, data_dir)
    table = table or _new_table(spark, "lanes")
    cut = sheet.select(F.percentile_approx("submitted_at", 0.5).alias("t")).collect()[0]["t"]
    runs.sync_sample_sheet(fq, sheet.filter(F.col("submitted_at") <= F.lit(cut)), g, table)
    runs.sync_sample_sheet(fq, sheet, g, table)
    return runs.read_lane_table(spark, table)


def _first_clean_lane(spark, data_dir):
    """The first usable lane without a bad record in either file."""
    bad = fastq.quarantined_records(records(spark, data_dir)).select(F.col("file_name").alias("bad")).distinct()
    lanes = usable_lanes(spark, data_dir)
    return lanes.join(bad, F.col("bad").isin(F.col("r1_file"), F.col("r2_file")), "left_anti").agg(F.min("r1_file")).first()[0]


def align_fastq_files_to_sam(spark, data_dir, r1_file=None, mode="fail", out=None, overwrite=False):
    """Lines of one lane's SAM file, also written; a bad record stops the job unless ``mode`` is drop."""
    fq, sheet, g = _sheet_inputs(spark, data_dir)
    lines = sam_files.lane_sam_lines(fq, sheet, g, r1_file or _first_clean_lane(spark, data_dir), mode=mode)
    return _saved(spark, lines.withColumn("file", F.lit("lane.sam")), "lane", out, overwrite)


def align_with_secondary_records(spark, data_dir, k=3, out=None, overwrite=False):
    """Records of up to ``k`` placements of each pair or lone mate, all for None; also one SAM file a lane."""
    opts = lane_files.options_for(AlignOptions(), k)
    ln = cut_lineage(lanes(spark, data_dir))
    run, g = _run(spark, data_dir, opts, ln)
    found = cut_lineage(lane_files.ranked_records(run, g, k, opts.score_min))
    _saved(spark, lane_files.sam_file_names(lane_files.lane_file_lines(found, ln, g.contigs, opts)), "ranked", out, overwrite)
    return found.select(*sr.RECORD_COLUMNS, "rank")


def alignment_rate_by_lane(spark, data_dir):
    return lane_rates.alignment_rate_by_lane(align_read_pairs(spark, data_dir), lanes(spark, data_dir))


def realign_earlier_runs(spark, data_dir, out=None):
    """Old and new place of every recorded mate; the new records are written as a table of SAM lines."""
    g = genome_index(spark, data_dir)
    compared, found = realignment.realign_runs(_sam(spark, data_dir), g)
    realignment.run_shard_lines(found, g.contigs).write.parquet(out or _new_table(spark, "realigned"))
    return compared


def sampled_alignment_rate(spark, data_dir, fraction=0.01):
    fq, sheet, g = _sheet_inputs(spark, data_dir)
    ln = usable_lanes(spark, data_dir)
    prepared = rd.prepare_pairs(al.lane_pairs(fq, ln), ln)
    return it.sampled_alignment_rate(prepared, ln, g, fraction=fraction)


def _usable_prepared(spark, data_dir):
    fq, _, g = _sheet_inputs(spark, data_dir)
    ln = usable_lanes(spark, data_dir)
    return rd.prepare_pairs(al.lane_pairs(fq, ln), ln), g


def rescue_mates_until_stable(spark, data_dir):
    prepared, g = _usable_prepared(spark, data_dir)
    placements, _ = it.rescue_until_stable(prepared, g)
    return pl.report_placements(placements, 1).select(*pl.REPORT_COLUMNS)


def realign_unaligned_relaxed(spark, data_dir):
    prepared, g = _usable_prepared(spark, data_dir)
    return it.realign_unaligned(prepared, g)


# ---- streams over landed lines ----------------------------------------------------------------------

def _landing(spark, data_dir, files_per_batch=None):
    return stream.landed_lines_stream(spark, data_dir, "fastq_lines.parquet", files_per_batch)


def stream_validate_fastq_lines(spark, data_dir, out=None):
    out = out or _new_table(spark, "validated")
    stream.run_stream(_landing(spark, data_dir), stream.validation_handler(out), f"{out}/_checkpoint")
    return stream.validated_records(spark, out)


def stream_landed_reads_by_sample(spark, data_dir, out=None):
    out = out or _new_table(spark, "landed")
    counts = stream.hourly_counts_stream(_landing(spark, data_dir))
    stream.run_stream(counts, stream.hourly_counts_handler(f"{out}/counts"), f"{out}/_checkpoint")
    return stream.landed_reads_by_sample(spark, f"{out}/counts")


def stream_align_landed_reads(spark, data_dir, out=None):
    out = out or _new_table(spark, "streamed")
    aligner = stream.StreamAligner(out, _t(spark, data_dir, "sample_sheet"), genome_index(spark, data_dir))
    stream.run_stream(_landing(spark, data_dir), aligner, f"{out}/_checkpoint")
    return stream.streamed_alignments(spark, out)
