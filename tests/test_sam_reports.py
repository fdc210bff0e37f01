"""Reports over earlier SAM runs, the resolved sample sheet and per-cycle bases, checked against SQL."""

import pytest

from frames import assert_frames_equal, duck, frame
from dunlin.plans import jobs
from dunlin.plans import sam_reports as rep
from dunlin.plans.read_qc import base_composition_sql
from dunlin.sources import fastq, sample_sheet

CASES = [
    (jobs.sam_flag_summary, rep.FLAG_SUMMARY_SQL, ["run"]),
    (jobs.insert_size_distribution, rep.INSERT_SIZE_HISTOGRAM_SQL, ["run", "tlen"]),
    (jobs.discordant_contig_pairs, rep.DISCORDANT_CONTIG_PAIRS_SQL, ["run", "rname", "rnext"]),
    (jobs.resolve_sample_sheet, sample_sheet.RESOLVED_SHEET_SQL, ["r1_file"]),
    (jobs.base_composition_by_cycle,
     base_composition_sql(fastq.VALIDATED_RECORDS_SQL, sample_sheet.RESOLVED_SHEET_SQL), ["r1_file", "mate", "cycle"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, query, sql, keys, which):
    folder = small_dir if which == "small" else odd_dir
    got = frame(query(spark, folder), keys)
    assert_frames_equal(got, duck(sql, folder), keys)
