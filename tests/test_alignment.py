"""End-to-end alignment of read pairs cut from a small random genome."""

import random

import pytest

from dunlin.operators import index as idx
from dunlin.operators import placement as pl
from dunlin.operators import reads
from dunlin.options import AlignOptions
from dunlin.plans import align as al

R1 = "runs/FC9/smp_t/smp_t_S1_L001_R1_00001.fastq"
COMP = str.maketrans("ACGTN", "TGCAN")
FRAG, READ = 300, 50


def revcomp(s):
    return s.translate(COMP)[::-1]


@pytest.fixture(scope="module")
def genome_seq():
    rnd = random.Random(11)
    return {f"chr{i}": "".join(rnd.choice("ACGT") for _ in range(4000)) for i in (1, 2)}


@pytest.fixture(scope="module")
def genome(spark, genome_seq):
    rows, n = [], 0
    for name, seq in genome_seq.items():
        rows.append(("ref/t.fa", n, f">{name} test contig"))
        n += 1
        for i in range(0, len(seq), 60):
            rows.append(("ref/t.fa", n, seq[i:i + 60]))
            n += 1
    fasta = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return idx.build_genome_index(fasta)


def pair(qname, m1, m2):
    return {"qname": qname, "m1": m1, "m2": m2}


@pytest.fixture(scope="module")
def cases(genome_seq):
    g = genome_seq["chr1"]
    g2 = genome_seq["chr2"]

    def frag(seq, p):
        f = seq[p:p + FRAG]
        return f[:READ], revcomp(f[-READ:])

    out = {}
    out["exact"] = (100, *frag(g, 100))
    m1, m2 = frag(g, 1000)
    m1 = m1[:20] + ("A" if m1[20] != "A" else "C") + m1[21:]
    out["mismatch"] = (1000, m1, m2)
    m1, m2 = frag(g, 2000)
    out["insertion"] = (2000, m1[:25] + "T" + m1[25:49], m2)
    m1, m2 = frag(g2, 500)
    out["reverse"] = (500, m2, m1)  # mate 1 on the reverse strand
    rnd = random.Random(5)
    out["unaligned"] = (None, "".join(rnd.choice("ACGT") for _ in range(READ)),
                        "".join(rnd.choice("ACGT") for _ in range(READ)))
    m1, m2 = frag(g, 3000)
    out["lowercase"] = (3000, m1.lower(), m2)
    return out


@pytest.fixture(scope="module")
def prepared(spark, cases):
    rows = []
    for i, (name, (_, s1, s2)) in enumerate(sorted(cases.items())):
        rows.append((R1, i, (f"@{name}/1", s1, "+", "I" * len(s1)), (f"@{name}/2", s2, "+", "I" * len(s2))))
    pairs = spark.createDataFrame(
        rows, "r1_file string, pair_id bigint, r1 struct<name:string,seq:string,plus:string,qual:string>, "
              "r2 struct<name:string,seq:string,plus:string,qual:string>")
    lanes = spark.createDataFrame([(R1, "phred33", 0, 0)], "r1_file string, quality_encoding string, trim5 int, trim3 int")
    return reads.prepare_pairs(pairs, lanes)


@pytest.fixture(scope="module")
def records(genome, prepared):
    run = al.align_prepared(prepared, genome)
    rows = al.records_of(run, genome).collect()
    return {(r["qname"], r["mate"]): r for r in rows}


def test_one_record_per_mate(records, cases):
    assert len(records) == 2 * len(cases)


def test_exact_pair_is_concordant(records):
    a, b = records[("exact", 1)], records[("exact", 2)]
    assert (a["rname"], a["pos"], a["cigar"], a["score"]) == ("chr1", 101, "50M", 0)
    assert a["flag"] & 2 and not a["flag"] & 4 and b["flag"] & 16
    assert a["tlen"] == FRAG and b["tlen"] == -FRAG
    assert (a["rnext"], a["pnext"], b["pnext"]) == ("=", b["pos"], a["pos"])
    assert a["pair_class"] == "CP" and a["mapq"] == 42


def test_mismatch_penalty_follows_quality(records):
    a = records[("mismatch", 1)]
    assert a["pos"] == 1001 and a["cigar"] == "50M" and a["score"] == -6 and a["nm"] == 1
    assert a["md"].startswith("20")


def test_insertion_is_a_gap(records):
    a = records[("insertion", 1)]
    assert a["pos"] == 2001 and "1I" in a["cigar"] and a["score"] == -8


def test_reverse_mate_one(records):
    a, b = records[("reverse", 1)], records[("reverse", 2)]
    assert a["rname"] == "chr2" and a["flag"] & 16 and not b["flag"] & 16 and a["flag"] & 2


def test_lowercase_bases_align(records):
    assert records[("lowercase", 1)]["pos"] == 3001


def test_unaligned_pair(records):
    a, b = records[("unaligned", 1)], records[("unaligned", 2)]
    assert a["flag"] & 4 and a["flag"] & 8 and b["flag"] & 4
    assert a["rname"] is None and a["cigar"] is None and a["pair_class"] == "UP"


def test_rows_do_not_depend_on_partitioning(spark, genome, prepared, records):
    again = al.align_prepared(prepared.repartition(3), genome)
    rows = al.records_of(again, genome).collect()
    assert {(r["qname"], r["mate"]): (r["pos"], r["cigar"], r["flag"]) for r in rows} == {
        k: (r["pos"], r["cigar"], r["flag"]) for k, r in records.items()}


def test_top_k_marks_secondaries(genome, prepared):
    run = al.align_prepared(prepared, genome)
    top = pl.report_placements(run.placements, 3).collect()
    assert all(r["mapq"] == 255 for r in top if r["rank"] > 1)
    assert all(r["rank"] <= 3 for r in top)


def test_options_are_checked():
    with pytest.raises(ValueError):
        AlignOptions(seed_mismatches=2).check()
