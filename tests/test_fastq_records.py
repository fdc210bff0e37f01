"""FASTQ lines to records, validation, pairing and per-file reports."""

import datetime as dt

from pyspark.sql import functions as F

from frames import assert_frames_equal, duck, frame
from dunlin.operators import pairing
from dunlin.plans import jobs
from dunlin.sources import fastq

T = dt.datetime(2026, 3, 2, 12, 0)
R1 = "runs/FC1/smp_a/smp_a_S1_L001_R1_00001.fastq"
R2 = "runs/FC1/smp_a/smp_a_S1_L001_R2_00001.fastq"


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(f, n, line, T) for f, n, line in rows], "file_name string, line_no bigint, line string, landed_at timestamp_ntz"
    )


def test_records_by_position_with_copies_cr_and_odd_records(spark):
    # Made-up FASTQ text, with a CR line end, a repeated delivery, a quality
    # line starting with '@', a broken separator and a truncated record.
    rows = [
        (R1, 0, "@r0 1:N:0:A\r"), (R1, 1, "ACGT\r"), (R1, 2, "+\r"), (R1, 3, "@III\r"),
        (R1, 0, "@r0 1:N:0:A\r"),
        (R1, 4, "@r1"), (R1, 5, "ACG"), (R1, 6, "-"), (R1, 7, "III"),
        (R1, 8, "r2"), (R1, 9, ""), (R1, 10, "+"), (R1, 11, ""),
        (R1, 12, "@r3"), (R1, 13, "ACGT"), (R1, 14, "+"), (R1, 15, "II"),
        (R1, 16, "@r4"), (R1, 17, "ACGT"),
    ]
    got = {r["record_no"]: r for r in fastq.validate_fastq_records(
        fastq.assemble_fastq_records(lines_df(spark, rows)), "keep").collect()}
    assert got[0]["name"] == "@r0 1:N:0:A" and got[0]["qual"] == "@III" and got[0]["error"] is None
    assert got[1]["error"] == "bad_separator"
    assert got[2]["error"] == "bad_name"
    assert got[3]["error"] == "length_mismatch"
    assert got[4]["error"] == "incomplete"
    assert len(got) == 5


def test_empty_read_is_valid(spark):
    rows = [(R1, 0, "@e"), (R1, 1, ""), (R1, 2, "+"), (R1, 3, "")]
    out = fastq.validate_fastq_records(fastq.assemble_fastq_records(lines_df(spark, rows)), "keep").collect()
    assert out[0]["error"] is None


def test_validation_matches_sql(spark, small_dir):
    got = frame(jobs.validate_fastq_records(spark, small_dir), ["file_name", "record_no"])
    want = duck(fastq.VALIDATED_RECORDS_SQL, small_dir)
    assert_frames_equal(got, want, ["file_name", "record_no"])


def test_validation_matches_sql_on_odd_rows(spark, odd_dir):
    got = frame(jobs.validate_fastq_records(spark, odd_dir), ["file_name", "record_no"])
    want = duck(fastq.VALIDATED_RECORDS_SQL, odd_dir)
    assert_frames_equal(got, want, ["file_name", "record_no"])


def test_read_lengths_match_sql(spark, small_dir):
    got = frame(jobs.read_length_distribution(spark, small_dir), ["file_name", "length"])
    want = duck(fastq.READ_LENGTH_HISTOGRAM_SQL, small_dir)
    assert_frames_equal(got, want, ["file_name", "length"])


def test_pairs_join_by_position_not_name(spark):
    rows = []
    for i, (n1, n2) in enumerate([("@a/1", "@a/2"), ("@b/1", "@c/2")]):
        rows += [(R1, 4 * i, n1), (R1, 4 * i + 1, "AC"), (R1, 4 * i + 2, "+"), (R1, 4 * i + 3, "II")]
        rows += [(R2, 4 * i, n2), (R2, 4 * i + 1, "GT"), (R2, 4 * i + 2, "+"), (R2, 4 * i + 3, "II")]
    rows += [(R1, 8, "@d/1"), (R1, 9, "AC"), (R1, 10, "+"), (R1, 11, "II")]
    valid = fastq.validate_fastq_records(fastq.assemble_fastq_records(lines_df(spark, rows)), "drop")
    pairs = pairing.pair_mates_by_position(valid).orderBy("pair_id").collect()
    assert [(p["pair_id"], p["r1"]["name"], p["r2"]["name"]) for p in pairs] == [
        (0, "@a/1", "@a/2"), (1, "@b/1", "@c/2")]
    mis = pairing.detect_mispaired_files(pairing.pair_mates_by_position(valid)).collect()
    assert len(mis) == 1 and mis[0]["r1_file"] == R1


def test_strict_pairing_sets_aside_unbalanced_files(spark, small_dir):
    strict = jobs.pair_mates_strict(spark, small_dir)
    rejected = jobs.rejected_file_pairs(spark, small_dir).select("r1_file")
    assert strict.join(rejected, "r1_file", "left_semi").count() == 0
    loose = jobs.pair_mates_by_position(spark, small_dir)
    assert strict.join(loose, ["r1_file", "pair_id"], "left_anti").count() == 0


def test_integrity_counts_copies(spark, small_dir):
    rep = jobs.check_fastq_file_integrity(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/fastq_lines.parquet")
    copies = raw.count() - raw.dropDuplicates(["file_name", "line_no"]).count()
    assert rep.agg(F.sum("duplicate_rows")).collect()[0][0] == copies


def test_lines_are_dealt_out_before_they_are_grouped(spark, small_dir):
    # Grouping within the scan would hold all lines of a file split in one task.
    lines = spark.read.parquet(f"{small_dir}/fastq_lines.parquet")
    for df in (fastq.load_fastq_lines(lines), fastq.assemble_fastq_records(lines), fastq.check_fastq_file_integrity(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, node in enumerate(plan) if "FileScan" in node)
        below = [node for node in plan[:scan] if "Aggregate" in node or "Exchange" in node]
        assert "REPARTITION_BY_NUM" in below[-1]
