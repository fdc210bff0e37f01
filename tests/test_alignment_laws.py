"""Laws every alignment record obeys, checked on the flagship output of the small data set."""

import math
import re

import pyarrow.parquet as pq
import pytest

from dunlin.plans import jobs


def contigs(small_dir):
    t = pq.read_table(f"{small_dir}/reference_lines.parquet").to_pandas()
    t = t.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    seqs, name = {}, None
    for line in t["line"]:
        if line.startswith(">"):
            name = re.split(r"[ \t\r]", line[1:], maxsplit=1)[0]
            seqs[name] = []
        elif name is not None:
            seqs[name].append(re.sub(r"[ \t\r]", "", line))
    return {k: re.sub("[^ACGT]", "N", "".join(v).upper()) for k, v in seqs.items()}


def penalty(seq, qual, ref, cigar):
    total, i, j = 0, 0, 0
    for n, op in re.findall(r"(\d+)([MID])", cigar):
        n = int(n)
        if op == "M":
            for _ in range(n):
                a, b = seq[i], ref[j]
                if a == "N" or b == "N":
                    total += 1
                elif a != b:
                    total += 2 + (4 * min(ord(qual[i]) - 33, 40)) // 40
                i += 1
                j += 1
        elif op == "I":
            total += 5 + 3 * n
            i += n
        else:
            total += 5 + 3 * n
            j += n
    return total, i, j


@pytest.fixture(scope="module")
def flagship(spark, small_dir):
    return jobs.align_read_pairs(spark, small_dir).collect()


def test_one_record_per_mate_of_every_prepared_pair(spark, small_dir, flagship):
    pairs = jobs.lanes(spark, small_dir)
    from dunlin.operators import reads
    from dunlin.plans import align as al

    prepared = reads.prepare_pairs(al.lane_pairs(jobs._t(spark, small_dir, "fastq_lines"), pairs), pairs).count()
    keys = {(r["r1_file"], r["pair_id"], r["mate"]) for r in flagship}
    assert len(keys) == len(flagship) == 2 * prepared


def test_scores_recompute_from_cigar_and_reach_minimum(small_dir, flagship):
    genome = contigs(small_dir)
    aligned = [r for r in flagship if not r["flag"] & 4]
    assert aligned
    for r in aligned:
        ref = genome[r["rname"]]
        pen, read_used, ref_used = penalty(r["seq"], r["qual"], ref[r["pos"] - 1:], r["cigar"])
        assert read_used == len(r["seq"])
        assert r["pos"] - 1 + ref_used <= len(ref)
        assert r["score"] == -pen, r
        assert r["score"] >= math.ceil(-0.6 - 0.6 * len(r["seq"]) - 1e-9)


def test_mate_fields_mirror(flagship):
    by_pair = {}
    for r in flagship:
        by_pair.setdefault((r["r1_file"], r["pair_id"]), {})[r["mate"]] = r
    for mates in by_pair.values():
        a, b = mates[1], mates[2]
        assert a["tlen"] == -b["tlen"]
        assert a["pnext"] == b["pos"] and b["pnext"] == a["pos"]
        if a["rname"] is not None and b["rname"] is not None:
            assert a["rnext"] == ("=" if a["rname"] == b["rname"] else b["rname"])
