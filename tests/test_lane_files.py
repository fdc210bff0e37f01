"""Alignment from text files, records of several placements, rates of lanes and earlier runs aligned anew."""

import os
import random
from collections import defaultdict

import pytest

from dunlin.operators.index import build_genome_index
from dunlin.plans import jobs
from dunlin.plans.align import align_prepared


def laws(records, k):
    """Check the ranks of all records and return them by mate and rank."""
    mates, totals, pairs = defaultdict(dict), defaultdict(int), defaultdict(dict)
    for r in records:
        assert r.rank not in mates[r.r1_file, r.pair_id, r.mate]
        mates[r.r1_file, r.pair_id, r.mate][r.rank] = r
        assert (r.rank > 1) == bool(r.flag & 256) and (r.rank == 1 or r.mapq == 255 and not r.flag & 4)
        totals[r.r1_file, r.pair_id, r.mate if r.pair_class == "UP" else 0, r.rank] += r.score or 0
        if r.pair_class != "UP":
            pairs[r.r1_file, r.pair_id, r.rank][r.mate] = r
    for found in mates.values():
        assert sorted(found) == list(range(1, len(found) + 1)) and (k is None or len(found) <= k)
    for (*group, rank), total in totals.items():
        assert rank == 1 or total <= totals[*group, rank - 1]
    for both in pairs.values():
        assert (both[1].pnext, both[2].pnext, both[1].tlen) == (both[2].pos, both[1].pos, -both[2].tlen)
    return mates


def test_ranked_records_of_landed_reads(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "ranked")
    records = jobs.align_with_secondary_records(spark, small_dir, 3, out).collect()
    first = {(r.r1_file, r.pair_id, r.mate): r for r in jobs.align_read_pairs(spark, small_dir).collect()}
    mates = laws(records, 3)
    assert set(mates) == set(first)
    for key, found in mates.items():
        # Ties may be reported either way.
        assert found[1].score == first[key].score and found[1].pair_class == first[key].pair_class
    written = sum(sum(not line.startswith("@") for line in open(os.path.join(path, f))) for path, _, files in os.walk(out) for f in files if f.endswith(".sam"))
    assert written == len(records)


def test_rates_count_every_lane_of_the_sheet(spark, small_dir):
    records = jobs.align_read_pairs(spark, small_dir).collect()
    got = {(r.r1_file, r.mate): r for r in jobs.alignment_rate_by_lane(spark, small_dir).collect()}
    assert set(got) == {(r.r1_file, m) for r in jobs.resolve_sample_sheet(spark, small_dir).collect() for m in (1, 2)}
    for (lane, mate), r in got.items():
        flags = [x.flag & 4 for x in records if (x.r1_file, x.mate) == (lane, mate)]
        assert (r.pairs, r.aligned, r.rate) == (len(flags), flags.count(0), flags.count(0) / len(flags) if flags else None)


def test_earlier_runs_are_compared_mate_by_mate(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/realigned"
    rows = jobs.realign_earlier_runs(spark, small_dir, out).collect()
    old = defaultdict(dict)
    for r in sorted(jobs.parse_sam_lines(spark, small_dir).where("flag & 256 = 0 and flag & 192 > 0").collect(), key=lambda r: (r.file_name, r.line_no)):
        old[r.run, r.qname].setdefault(1 if r.flag & 64 else 2, r)
    pairs = {key: mates for key, mates in old.items() if len(mates) == 2}
    assert sorted((r.run, r.qname, r.mate) for r in rows) == sorted((*key, m) for key in pairs for m in (1, 2))
    for r in rows:
        was = pairs[r.run, r.qname][r.mate]
        before = (None, None, None) if was.flag & 4 else (was.rname, was.pos, bool(was.flag & 16))
        now = (r.new_rname, r.new_pos, r.new_reverse)
        assert (r.old_rname, r.old_pos, r.old_reverse) == before and (r.new_score is None) == (now == (None, None, None))
        aligned = before[0] is not None, now[0] is not None
        assert r.outcome == {(True, False): "lost", (False, True): "gained", (False, False): "unaligned"}.get(aligned, "same" if before == now else "moved")
    assert sum(r.outcome == "same" for r in rows) > len(rows) / 2
    written = spark.read.parquet(out)
    assert written.where("line not like '@%'").count() == len(rows) and written.groupBy("file_name", "line_no").count().where("count > 1").isEmpty()
