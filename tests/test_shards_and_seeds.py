"""Sharded SAM and FASTQ outputs, per-cycle QC and frequent-seed estimates."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_equal, duck, frame
from dunlin.operators import index as idx
from dunlin.plans import jobs
from dunlin.plans import read_qc as qc
from dunlin.plans import sam_reports


def text_below(folder):
    """Text of each file below ``folder``."""
    found = {}
    for path, _, files in os.walk(folder):
        for f in files:
            if not f.startswith("."):
                with open(os.path.join(path, f)) as text:
                    found[os.path.relpath(os.path.join(path, f), folder)] = text.read()
    return found


def by_file(lines, name):
    """Text of each file that numbered lines make, named by ``name``."""
    found = {}
    for r in sorted(lines.collect(), key=lambda r: r.line_no):
        found[name(r)] = found.get(name(r), "") + r.line + "\n"
    return found


def test_sam_shards_keep_every_record_once(spark, small_dir, scratch_dir):
    merged = jobs.merge_sam_shards(spark, small_dir)
    records = Counter((r[0], r[1]) for r in merged.filter(~F.col("line").startswith("@")).select("run", "line").collect())
    for n in (1, 3):
        shards = jobs.write_sam_shards(spark, small_dir, n)
        body = shards.filter(~F.col("line").startswith("@")).select("run", "line").collect()
        assert Counter((r[0], r[1]) for r in body) == records
        heads = shards.filter(F.col("line").startswith("@")).groupBy("run", "shard").count()
        full = merged.filter(F.col("line").startswith("@")).groupBy("run").agg(F.count(F.lit(1)).alias("h"))
        assert heads.join(full, "run").filter(F.col("count") != F.col("h")).count() == 0
        numbers = shards.groupBy("run", "shard").agg(F.count(F.lit(1)).alias("c"), F.max("line_no").alias("m"))
        assert numbers.filter(F.col("m") != F.col("c") - 1).count() == 0
    out = os.path.join(scratch_dir, "sam")
    lines = jobs.write_sam_shards(spark, small_dir, 2, out)
    assert text_below(out) == by_file(lines, lambda r: f"{r.run}/{r.run}-{r.shard:05d}.sam")
    with pytest.raises(FileExistsError):
        jobs.write_sam_shards(spark, small_dir, 2, out)


def test_runs_become_one_file_each(spark, small_dir, scratch_dir):
    for job in (jobs.merge_sam_shards, jobs.sort_runs_by_coordinate):
        out = os.path.join(scratch_dir, job.__name__)
        lines = job(spark, small_dir, out)
        assert text_below(out) == by_file(lines, lambda r: f"{r.run}.sam")
        with pytest.raises(FileExistsError):
            job(spark, small_dir, out)
    out = os.path.join(scratch_dir, "unaligned")
    reads = {(r.run, r.mate, r.name, r.seq, r.qual) for r in jobs.unaligned_pairs_to_fastq(spark, small_dir, out).collect()}
    found, names = set(), {}
    for file, text in text_below(out).items():
        run, mate = file.removesuffix("_001.fastq").rsplit("_R", 1)
        records = list(zip(*[iter(text.split("\n")[:-1])] * 4))
        found |= {(run, int(mate), name, seq, qual) for name, seq, _, qual in records}
        names.setdefault(run, []).append([name[:-2] for name, *_ in records])
    assert found == reads and all(a == b for a, b in names.values())


def test_fastq_shards_read_back_as_the_same_pairs(spark, small_dir, scratch_dir):
    pairs = jobs.pair_mates_by_position(spark, small_dir)
    out = os.path.join(scratch_dir, "staged")
    lines = jobs.stage_fastq_shards(spark, small_dir, 3, out)
    assert text_below(out) == by_file(lines, lambda r: f"reads_R{r.mate}_{r.shard:05d}.fastq")
    assert lines.groupBy("shard", "mate", "line_no").count().filter("count > 1").count() == 0
    from dunlin.operators.pairing import pair_mates_by_position
    from dunlin.sources import fastq

    names = lines.select(
        F.format_string("staged/s%d_R%d_.fastq", "shard", "mate").alias("file_name"), "line_no", "line")
    again = pair_mates_by_position(fastq.validate_fastq_records(fastq.assemble_fastq_records(names), "drop"))
    a = again.select("r1.name", "r1.seq", "r1.qual", "r2.name", "r2.seq", "r2.qual")
    b = pairs.select("r1.name", "r1.seq", "r1.qual", "r2.name", "r2.seq", "r2.qual")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_cycle_tables_cover_every_base(spark, small_dir):
    norm = jobs.normalize_qualities_by_sheet(spark, small_dir)
    comp = jobs.base_composition_by_cycle(spark, small_dir)
    total = comp.agg(F.sum(F.col("a") + F.col("c") + F.col("g") + F.col("t") + F.col("n"))).collect()[0][0]
    assert total == norm.agg(F.sum(F.length("seq"))).collect()[0][0]
    prof = jobs.cycle_quality_profile(spark, small_dir)
    ok = norm.filter(F.col("error").isNull())
    assert prof.agg(F.sum("reads")).collect()[0][0] == ok.agg(F.sum(F.length("qual"))).collect()[0][0]
    assert prof.filter((F.col("mean_quality") < 0) | (F.col("mean_quality") > 93)).count() == 0


def test_frequent_read_seeds_meet_their_bounds(spark, small_dir):
    seeds = jobs.extract_read_seeds(spark, small_dir)
    exact = seeds.groupBy("seed").count()
    total = seeds.count()
    got = qc.approx_frequent_read_seeds(seeds)
    must = exact.filter(F.col("count") >= 0.001 * total)
    assert must.join(got, "seed", "left_anti").count() == 0
    j = got.join(exact, "seed")
    assert j.filter(F.col("count") < 0.0005 * total).count() == 0
    assert j.filter(F.abs(F.col("est_count") - F.col("count")) > 0.0005 * total).count() == 0


def test_frequent_genome_seeds_meet_their_bounds(spark, small_dir):
    index = jobs.seed_index(spark, small_dir)
    exact = index.groupBy("seed").count()
    cap = 5
    got = idx.approx_frequent_genome_seeds(index, cap)
    assert exact.filter(F.col("count") > 2 * cap).join(got, "seed", "left_anti").count() == 0
    j = got.join(exact, "seed")
    assert j.filter(F.col("count") <= cap / 2).count() == 0
    assert j.filter(F.abs(F.col("est_occurrences") - F.col("count")) > 0.1 * F.col("count")).count() == 0


def test_mapq_histogram_matches_sql(spark, small_dir):
    got = frame(jobs.mapq_histogram(spark, small_dir), ["run", "mapq"])
    want = duck(sam_reports.MAPQ_HISTOGRAM_SQL, small_dir)
    assert_frames_equal(got, want, ["run", "mapq"])
